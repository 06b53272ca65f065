SELECT source_db, order_key, count(*) AS line_count, coalesce(sum(quantity), 0) AS quantity,
       round(coalesce(sum(extended_price), 0), 2) AS gross, min(line_ts) AS first_line_ts,
       max(line_ts) AS last_line_ts, count(DISTINCT date_trunc('month', line_ts))::INT AS load_count
FROM order_lines WHERE line_deleted = 0 AND order_key IS NOT NULL AND line_ts IS NOT NULL
GROUP BY ALL

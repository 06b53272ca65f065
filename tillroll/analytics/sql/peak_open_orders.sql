WITH spans AS (
    SELECT source_db, branch_id, (line_ts - INTERVAL 6 HOUR)::DATE AS business_date, order_key,
           min(line_ts) AS opens, max(line_ts) AS closes
    FROM order_lines
    WHERE line_deleted = 0 AND order_key IS NOT NULL AND branch_id IS NOT NULL
      AND line_ts IS NOT NULL
    GROUP BY ALL),
openings AS (
    SELECT source_db, branch_id, business_date, a.order_key, a.opens, count(*) AS open_orders
    FROM spans a JOIN spans b USING (source_db, branch_id, business_date)
    WHERE a.opens BETWEEN b.opens AND b.closes GROUP BY ALL)
SELECT source_db, branch_id, business_date, count(*) AS order_count, max(open_orders) AS peak_open,
       first(opens ORDER BY open_orders DESC, opens) AS peak_ts
FROM openings GROUP BY ALL

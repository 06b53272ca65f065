WITH pairs AS (
    SELECT source_db, branch_id,
           date_trunc('month', order_ts - INTERVAL 6 HOUR)::DATE AS month_start,
           (line_deleted = 0 AND header_deleted = 0) IS TRUE AS live,
           coalesce(extended_price, 0) AS price,
           coalesce(amount_due / nullif(sub_total, 0), 0) AS ratio
    FROM order_lines JOIN order_headers USING (source_db, order_key) WHERE order_ts IS NOT NULL)
SELECT source_db, branch_id, month_start, count(*) AS line_count,
       count(*) FILTER (NOT live) AS void_lines, sum(if(live, 0, price)) AS void_gross,
       sum(if(live, price, 0)) AS gross,
       sum(if(live AND ratio < 1, price * (1 - ratio), 0)) AS discounts,
       sum(if(live AND ratio > 1, price * (ratio - 1), 0)) AS surcharges,
       sum(if(live, price * ratio, 0)) AS net_sales
FROM pairs GROUP BY ALL

-- uses: upsert_order_headers
WITH headers AS (
    SELECT false AS restated, *
    FROM order_headers SEMI JOIN header_changes USING (source_db, order_key)
    UNION ALL
    SELECT true, * EXCLUDE (change_id) FROM upsert_order_headers WHERE change_id IS NOT NULL),
lines AS (
    SELECT *, (date_trunc('month', line_ts) - to_months(unnest([0, 1])))::DATE AS month_start,
           coalesce(extended_price * amount_due / nullif(sub_total, 0), 0) AS sales
    FROM order_lines
    JOIN headers USING (source_db, order_key)
    JOIN branches USING (source_db, branch_id)
    WHERE line_deleted = 0 AND header_deleted = 0)
SELECT month_start,
       CASE WHEN order_type_code BETWEEN 1 AND 4 THEN 'Alacarte'
            WHEN order_type_code = 5 THEN 'Package' ELSE 'Undefined' END AS order_type,
       count(*) FILTER (NOT restated) AS lines_before, count(*) FILTER (restated) AS lines_after,
       sum(if(restated, 0, sales)) AS sales_before, sum(if(restated, sales, 0)) AS sales_after
FROM lines
WHERE line_ts <= month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY
  AND month(order_ts - INTERVAL 6 HOUR) = month(month_start)
GROUP BY ALL

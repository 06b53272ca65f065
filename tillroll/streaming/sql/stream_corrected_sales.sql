-- uses: upsert_order_headers
SELECT branch_name AS store, (order_ts - INTERVAL 6 HOUR)::DATE AS business_date,
       CASE WHEN order_type_code BETWEEN 1 AND 4 THEN 'Alacarte'
            WHEN order_type_code = 5 THEN 'Package' ELSE 'Undefined' END AS order_type,
       count(*) AS line_count, count(DISTINCT (source_db, order_key)) AS order_count,
       coalesce(sum(quantity) FILTER (NOT isnan(quantity)), 0) AS quantity,
       coalesce(sum(extended_price * amount_due / nullif(sub_total, 0)), 0) AS sales
FROM order_lines
JOIN upsert_order_headers USING (source_db, order_key)
JOIN branches USING (source_db, branch_id)
WHERE line_deleted = 0 AND header_deleted = 0 AND order_ts IS NOT NULL
GROUP BY ALL

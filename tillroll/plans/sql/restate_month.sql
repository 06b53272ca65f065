-- uses: upsert_order_headers, filter_extract_window, active_aliases, active_products
WITH headers AS (
    SELECT false AS restated, * FROM order_headers
    UNION ALL SELECT true, * EXCLUDE (change_id) FROM upsert_order_headers),
lines AS (
    SELECT restated, order_key, branch_name AS store,
           CASE WHEN order_type_code BETWEEN 1 AND 4 THEN 'Alacarte'
                WHEN order_type_code = 5 THEN 'Package' ELSE 'Undefined' END AS order_type,
           if(p.product_type = 'Visitor', quantity, 0) AS visitors,
           extended_price * amount_due / nullif(sub_total, 0) AS sales
    FROM filter_extract_window
    JOIN headers USING (source_db, order_key)
    JOIN branches USING (source_db, branch_id)
    LEFT JOIN active_aliases a ON lower(a.old_name) = lower(item_text)
    LEFT JOIN active_products p ON lower(p.product) = lower(coalesce(a.new_name, item_text))
    WHERE line_deleted = 0 AND header_deleted = 0 AND month(order_ts - INTERVAL 6 HOUR) = 6
      AND branch_name IS NOT NULL AND item_text IS NOT NULL),
bills AS (
    SELECT restated, min(store) AS store,
           first(order_type ORDER BY lines.store, order_type) <> 'Undefined' AS counted,
           coalesce(sum(visitors), 0) AS visitors, coalesce(sum(sales), 0) AS sales
    FROM lines GROUP BY restated, order_key)
SELECT store,
       sum(if(counted AND NOT restated, sales, 0)) AS sales_before,
       sum(if(counted AND restated, sales, 0)) AS sales_after,
       sum(if(counted AND NOT restated, visitors, 0)) AS visitors_before,
       sum(if(counted AND restated, visitors, 0)) AS visitors_after,
       count(*) FILTER (counted AND NOT restated) AS checks_before,
       count(*) FILTER (counted AND restated) AS checks_after
FROM bills GROUP BY store

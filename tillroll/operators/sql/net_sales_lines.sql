-- uses: with_net_sales
SELECT branch_name AS store, (order_ts - INTERVAL 6 HOUR)::DATE AS business_date,
       hour(order_ts)::INT AS hour, order_key AS check_id,
       CASE WHEN order_type_code BETWEEN 1 AND 4 THEN 'Alacarte'
            WHEN order_type_code = 5 THEN 'Package' ELSE 'Undefined' END AS order_type,
       item_text AS product, quantity, sales, line_ts
FROM with_net_sales
WHERE line_deleted = 0 AND header_deleted = 0 AND order_ts IS NOT NULL

-- uses: active_aliases, active_products
WITH lines AS (
    SELECT source_db, branch_id, order_key, product_type,
           epoch(line_ts - min(line_ts) OVER (PARTITION BY source_db, branch_id, order_key))
               AS delay
    FROM order_lines
    LEFT JOIN active_aliases a ON lower(a.old_name) = lower(item_text)
    LEFT JOIN active_products p ON lower(p.product) = lower(coalesce(a.new_name, item_text))
    WHERE line_deleted = 0 AND order_key IS NOT NULL AND branch_id IS NOT NULL
      AND line_ts IS NOT NULL),
waits AS (
    SELECT source_db, branch_id, order_key, product_type, min(delay) AS wait
    FROM lines WHERE product_type IS NOT NULL GROUP BY ALL)
SELECT source_db, branch_id, product_type, count(*) AS order_count,
       count(*) FILTER (wait = 0) AS opening_orders, median(wait) AS median_wait_seconds
FROM waits GROUP BY ALL

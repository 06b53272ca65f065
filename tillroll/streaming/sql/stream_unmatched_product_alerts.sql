-- uses: active_aliases, active_products
SELECT coalesce(new_name, item_text) AS product, count(*) AS line_count,
       min(line_ts) AS first_line_ts, max(line_ts) AS last_line_ts
FROM order_lines LEFT JOIN active_aliases ON lower(old_name) = lower(item_text)
WHERE line_deleted = 0 AND item_text IS NOT NULL
  AND lower(coalesce(new_name, item_text)) NOT IN (SELECT lower(product) FROM active_products)
GROUP BY ALL

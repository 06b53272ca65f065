WITH live AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_id FROM order_lines
    WHERE line_deleted = 0 AND order_key IS NOT NULL AND item_text IS NOT NULL
      AND line_ts IS NOT NULL),
matched AS (
    SELECT r.line_id, r.source_db, r.order_key, r.branch_id, r.item_text, r.line_ts, r.quantity,
           r.extended_price, max(s.line_ts) AS sale_ts,
           coalesce(sum(s.quantity), 0) AS sold_quantity
    FROM live r
    LEFT JOIN live s ON s.source_db = r.source_db AND s.order_key = r.order_key
        AND s.item_text = r.item_text AND s.line_ts <= r.line_ts AND s.quantity > 0
    WHERE r.quantity < 0 GROUP BY ALL)
SELECT * EXCLUDE (line_id) FROM matched

SELECT source_db, order_key, branch_id, order_ts, line_ts, item_text, quantity,
       extended_price * coalesce(amount_due / nullif(sub_total, 0), 0) AS sales
FROM order_lines JOIN order_headers USING (source_db, order_key)
WHERE line_deleted = 0 AND header_deleted = 0
  AND line_ts BETWEEN order_ts - INTERVAL 1 HOUR AND order_ts + INTERVAL 24 HOUR

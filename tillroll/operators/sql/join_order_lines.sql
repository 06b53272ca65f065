SELECT source_db, branch_id, order_key, line_ts, item_text, quantity, extended_price, line_deleted,
       order_ts, order_type_code, amount_due, sub_total, header_deleted, branch_name
FROM order_lines
JOIN order_headers USING (source_db, order_key)
JOIN branches USING (source_db, branch_id)

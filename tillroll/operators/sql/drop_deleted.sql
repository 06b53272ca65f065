-- uses: join_order_lines
SELECT * FROM join_order_lines WHERE line_deleted = 0 AND header_deleted = 0

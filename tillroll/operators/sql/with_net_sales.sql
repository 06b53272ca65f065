-- uses: join_order_lines
SELECT *, extended_price * coalesce(amount_due / nullif(sub_total, 0), 0) AS sales
FROM join_order_lines

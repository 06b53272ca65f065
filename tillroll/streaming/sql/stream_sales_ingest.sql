-- uses: net_sales_lines
SELECT * EXCLUDE (line_ts) FROM net_sales_lines

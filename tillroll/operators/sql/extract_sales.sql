-- uses: net_sales_lines
SELECT * EXCLUDE (line_ts) FROM net_sales_lines
WHERE line_ts BETWEEN TIMESTAMP '2023-06-01' AND TIMESTAMP '2023-07-02' AND month(business_date) = 6

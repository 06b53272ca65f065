SELECT * FROM order_lines
WHERE line_ts BETWEEN TIMESTAMP '2023-06-01' AND TIMESTAMP '2023-07-02'

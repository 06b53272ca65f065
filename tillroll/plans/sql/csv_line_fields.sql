WITH records AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
                   THEN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",]*),', 1) END AS raw,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
    FROM sales_csv),
wanted (number, name, label) AS (
    VALUES (1, 'store', 'Store'), (2, 'business_date', 'Date'), (3, 'hour', 'Hour'),
           (4, 'check_id', 'Check'), (5, 'order_type', 'Order Type'), (6, 'product', 'Product'),
           (7, 'quantity', 'Quantity'), (8, 'sales', 'Sales')),
headings AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS heading,
           generate_subscripts(fields, 1) AS place
    FROM records WHERE line_no = 1),
layouts AS (
    SELECT file_name, width, list(place ORDER BY number) AS places
    FROM headings JOIN wanted ON heading IN (name, label)
    GROUP BY ALL HAVING count(*) = 8 AND count(DISTINCT number) = 8)
SELECT file_name, line_no, raw_line, width, len(fields) AS field_count,
       [fields[p] FOR p IN places] AS v
FROM records LEFT JOIN layouts USING (file_name) WHERE line_no > 1 AND raw_line <> ''

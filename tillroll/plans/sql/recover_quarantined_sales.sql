-- uses: csv_line_fields, load_sales_csv
WITH refused AS (
    SELECT file_name, line_no, status, raw_line, header_line,
           [v[1], regexp_replace(v[2], '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1'), v[3], v[4], v[5],
            v[6], replace(v[7], ',', '.'), replace(v[8], ',', '.')] AS u
    FROM csv_line_fields
    JOIN load_sales_csv USING (file_name, line_no)
    LEFT JOIN (SELECT file_name, raw_line AS header_line FROM sales_csv WHERE line_no = 1)
        USING (file_name)
    WHERE status <> 'ok'),
retried AS (
    SELECT file_name, line_no, status, CASE
        WHEN raw_line = header_line THEN 'repeated_header'
        WHEN status <> 'bad_value'
          OR u[2] IS NOT NULL AND NOT (regexp_full_match(u[2], '\d{4}-\d\d-\d\d')
                AND u[2] >= '0001' AND try_cast(u[2] AS DATE) IS NOT NULL)
          OR u[3] IS NOT NULL AND NOT (regexp_full_match(u[3], '-?\d+')
                AND try_cast(u[3] AS INT) IS NOT NULL)
          OR false IN [regexp_full_match(n, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                AND isfinite(try_cast(n AS DOUBLE)) IS TRUE FOR n IN u[7:8] IF n IS NOT NULL]
        THEN 'rejected'
        ELSE 'recovered' END AS outcome, if(outcome = 'recovered', u, NULL) AS w
    FROM refused)
SELECT file_name, line_no, status, outcome, w[1] AS store, w[2]::DATE AS business_date,
       w[3]::INT AS hour, w[4] AS check_id, w[5] AS order_type, w[6] AS product,
       w[7]::DOUBLE AS quantity, w[8]::DOUBLE AS sales
FROM retried

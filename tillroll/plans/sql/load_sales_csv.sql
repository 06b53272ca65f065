-- uses: csv_line_fields
WITH judged AS (
    SELECT file_name, line_no, CASE
        WHEN width IS NULL THEN 'bad_header'
        WHEN field_count IS DISTINCT FROM width THEN 'bad_shape'
        WHEN v[2] IS NOT NULL AND NOT (regexp_full_match(v[2], '\d{4}-\d\d-\d\d')
                AND v[2] >= '0001' AND try_cast(v[2] AS DATE) IS NOT NULL)
          OR v[3] IS NOT NULL AND NOT (regexp_full_match(v[3], '-?\d+')
                AND try_cast(v[3] AS INT) IS NOT NULL)
          OR v[4] IS NOT NULL AND NOT (regexp_full_match(v[4], '-?\d+')
                AND try_cast(v[4] AS BIGINT) IS NOT NULL)
          OR false IN [regexp_full_match(n, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
                AND isfinite(try_cast(n AS DOUBLE)) IS TRUE FOR n IN v[7:8] IF n IS NOT NULL]
        THEN 'bad_value'
        ELSE 'ok' END AS status, if(status = 'ok', v, NULL) AS w
    FROM csv_line_fields)
SELECT file_name, line_no, status, w[1] AS store, w[2]::DATE AS business_date, w[3]::INT AS hour,
       w[4]::BIGINT AS check_id, w[5] AS order_type, w[6] AS product, w[7]::DOUBLE AS quantity,
       w[8]::DOUBLE AS sales
FROM judged

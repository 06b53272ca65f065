WITH all_rows (source_db, table_name, calendar_date, order_key) AS (
    SELECT source_db, 'order_lines', line_ts::DATE, order_key FROM order_lines
    UNION ALL SELECT source_db, 'order_headers', order_ts::DATE, order_key FROM order_headers
    UNION ALL SELECT source_db, 'branches', NULL, NULL FROM branches)
SELECT source_db, table_name, calendar_date, count(*) AS row_count,
       count(DISTINCT order_key) AS order_count
FROM all_rows GROUP BY ALL

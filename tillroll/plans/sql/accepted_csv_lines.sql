-- uses: load_sales_csv
SELECT * EXCLUDE (file_name, line_no, status) FROM load_sales_csv WHERE status = 'ok'

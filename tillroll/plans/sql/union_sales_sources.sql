-- uses: extract_sales, filter_business_month, accepted_csv_lines
SELECT 'database' AS origin, * FROM extract_sales
UNION ALL SELECT 'export', * FROM filter_business_month
UNION ALL SELECT 'csv', * FROM accepted_csv_lines WHERE strftime(business_date, '%Y-%m') = '2023-06'

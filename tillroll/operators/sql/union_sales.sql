-- uses: extract_sales, filter_business_month
SELECT * FROM extract_sales UNION ALL SELECT * FROM filter_business_month

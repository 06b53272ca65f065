-- uses: running_month_extract AS sales_export, unmatched_products
SELECT * FROM unmatched_products

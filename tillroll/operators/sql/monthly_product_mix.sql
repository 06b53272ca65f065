-- uses: extract_sales AS sales_export, product_mix
SELECT * FROM product_mix

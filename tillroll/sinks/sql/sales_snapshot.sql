-- uses: extract_sales
SELECT * REPLACE (nullif(store, '') AS store, nullif(product, '') AS product) FROM extract_sales

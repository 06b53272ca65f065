-- uses: enriched_lines
WITH sold AS (
    SELECT store, product, sum(sales) AS amount
    FROM enriched_lines WHERE product_matched AND quantity > 0 GROUP BY ALL),
stores AS (SELECT store, sum(amount) AS turnover FROM sold GROUP BY store),
common AS (
    SELECT product, count(*) AS selling_stores, sum(amount) AS product_sales,
           sum(turnover) AS sellers_turnover
    FROM sold JOIN stores USING (store)
    GROUP BY product HAVING 2 * count(*) >= (SELECT count(*) FROM stores)),
expected AS (SELECT *, unnest((SELECT list(store) FROM stores)) AS store FROM common)
SELECT store, product, selling_stores,
       turnover::DOUBLE * product_sales / nullif(sellers_turnover, 0) AS expected_sales
FROM expected JOIN stores USING (store) ANTI JOIN sold USING (store, product)

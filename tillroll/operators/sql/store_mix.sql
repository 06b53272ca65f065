-- uses: store_product_sales
WITH cells AS (
    SELECT *, unnest((SELECT list(DISTINCT store) FROM store_product_sales)) AS store
    FROM (SELECT DISTINCT product, order_type, product_type, category, product_group, detail
          FROM store_product_sales))
SELECT product, order_type, store, c.product_type, c.category, c.product_group, c.detail,
       coalesce(quantity, 0) AS quantity, coalesce(sales, 0) AS sales
FROM cells c LEFT JOIN store_product_sales USING (product, order_type, store)

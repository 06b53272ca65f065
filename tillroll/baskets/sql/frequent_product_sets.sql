-- uses: held_products
WITH RECURSIVE total AS (SELECT count(DISTINCT check_id) FROM held_products),
holders (products, check_id) AS (
    SELECT DISTINCT []::VARCHAR[], check_id FROM held_products
    UNION ALL
    SELECT list_append(products, product), check_id
    FROM holders JOIN held_products USING (check_id)
    WHERE len(products) = 0 OR product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) >= greatest(5, (FROM total) / 500))
SELECT products, len(products)::INT AS set_size, count(*) AS check_count,
       count(*) / (FROM total) AS support
FROM holders WHERE len(products) > 0 GROUP BY products

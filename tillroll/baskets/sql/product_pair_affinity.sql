-- uses: held_products
WITH total AS (SELECT count(DISTINCT check_id) FROM held_products),
held AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM held_products)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_checks, a.n AS a_checks,
       b.n AS b_checks, count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
       count(*) * (FROM total) / (a.n * b.n) AS lift
FROM held a JOIN held b ON a.check_id = b.check_id AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n HAVING count(*) >= 3 AND 2000 * count(*) >= (FROM total)

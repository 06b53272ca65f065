-- uses: enriched_lines
WITH sold AS (
    SELECT product, product_type, sum(sales) AS amount
    FROM enriched_lines GROUP BY ALL HAVING amount > 0),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(amount) OVER best_first AS so_far,
           sum(amount) OVER (PARTITION BY product_type) AS total
    FROM sold WINDOW best_first AS (PARTITION BY product_type ORDER BY amount DESC, product))
SELECT product, product_type, amount::DOUBLE AS sales, place::INT AS sales_rank,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

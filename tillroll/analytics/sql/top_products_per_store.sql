-- uses: enriched_lines
WITH sold AS (
    SELECT store, date_trunc('month', business_date)::DATE AS month_start, product,
           sum(quantity) AS quantity, sum(sales) AS amount
    FROM enriched_lines GROUP BY ALL HAVING amount > 0)
SELECT store, month_start,
       row_number() OVER (PARTITION BY store, month_start ORDER BY amount DESC, product)::INT
           AS sales_rank,
       product, quantity, amount::DOUBLE AS sales,
       amount::DOUBLE / sum(amount) OVER (PARTITION BY store, month_start)::DOUBLE AS sales_share
FROM sold QUALIFY sales_rank <= 10

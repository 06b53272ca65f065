-- uses: checks, baskets
WITH contents AS (
    SELECT check_id, count(*) AS product_count,
           list((product, quantity, sales) ORDER BY product) AS content
    FROM baskets GROUP BY check_id HAVING product_count >= 3)
SELECT check_id,
       min(check_id) OVER (PARTITION BY store, order_type, business_date, hour, content)
           AS original_check_id,
       store, business_date, product_count, sales::DOUBLE AS sales
FROM checks JOIN contents USING (check_id) QUALIFY original_check_id < check_id

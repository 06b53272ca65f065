-- uses: enriched_lines
WITH nodes AS (
    SELECT (4 - bit_count(grouping(category, product_group, detail, product)))::INT AS depth,
           category, product_group, detail, product, sum(quantity) AS quantity,
           sum(sales) AS sales, count(DISTINCT check_id) AS check_count
    FROM enriched_lines GROUP BY ROLLUP (category, product_group, detail, product)
    HAVING count(*) > 0)
SELECT * REPLACE (sales::DOUBLE AS sales),
       if(depth > 0, sales::DOUBLE / nullif(sum(sales) OVER siblings, 0)::DOUBLE, NULL)
           AS share_of_parent
FROM nodes
WINDOW siblings AS (PARTITION BY depth, [category, product_group, detail][1:greatest(depth - 1, 0)])

-- uses: enriched_lines
SELECT check_id, product, product_type, category, product_group, detail,
       sum(quantity) AS quantity, sum(sales) AS sales
FROM enriched_lines GROUP BY ALL

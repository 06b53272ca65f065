-- uses: classified_lines
SELECT product, product_type, category, product_group, detail, ownership, order_type,
       sum(quantity) AS quantity, sum(sales)::DOUBLE AS sales
FROM classified_lines GROUP BY ALL

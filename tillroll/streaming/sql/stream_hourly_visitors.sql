-- uses: enriched_lines
SELECT store, business_date, hour, sum(if(product_type = 'Visitor', quantity, 0)) AS visitors,
       sum(sales)::DOUBLE AS sales
FROM enriched_lines GROUP BY ALL

-- uses: enriched_lines
WITH months AS (
    SELECT product,
           sum(if(month(business_date) = 5, quantity, 0)) AS prior_quantity,
           sum(if(month(business_date) = 5, sales, 0))::DOUBLE AS prior_sales,
           sum(if(month(business_date) = 6, quantity, 0)) AS quantity,
           sum(if(month(business_date) = 6, sales, 0))::DOUBLE AS sales
    FROM enriched_lines WHERE business_date BETWEEN '2023-05-01' AND '2023-06-30' GROUP BY product)
SELECT product,
       if(quantity > 0, if(prior_quantity > 0, 'continuing', 'new'),
                        if(prior_quantity > 0, 'dropped', 'other')) AS status,
       prior_quantity, prior_sales, quantity, sales,
       if(status = 'continuing', quantity * prior_sales / prior_quantity, NULL)
           AS sales_at_prior_price,
       100 * sales / nullif(sales_at_prior_price, 0) AS price_index
FROM months

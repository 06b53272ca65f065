-- uses: enriched_lines
WITH headings AS (
    SELECT check_id, store, order_type, business_date, hour, ownership, region FROM enriched_lines
    QUALIFY row_number() OVER (
        PARTITION BY check_id ORDER BY store, order_type, business_date, hour) = 1),
totals AS (
    SELECT check_id,
           sum(if(product_type = 'Visitor', quantity, 0)) AS visitors,
           sum(if(product_type = 'Beverage', quantity, 0)) AS beverage,
           sum(if(product_type = 'Starter', quantity, 0)) AS starter,
           sum(if(product_type = 'Other', quantity, 0)) AS other,
           sum(if(product_type = 'Soup', quantity, 0)) AS soup,
           sum(if(product_type = 'Dessert', quantity, 0)) AS dessert,
           sum(if(product_type = 'Hot Drink', quantity, 0)) AS hot_drink,
           sum(sales) AS sales
    FROM enriched_lines GROUP BY ALL)
SELECT * FROM headings JOIN totals USING (check_id)

-- uses: enriched_lines
WITH units AS (
    SELECT order_type, category, product_group,
           sum(if(ownership = 'OWN', quantity, 0)) AS own_quantity,
           sum(if(ownership = 'FR', quantity, 0)) AS fr_quantity
    FROM enriched_lines WHERE ownership IN ('OWN', 'FR') GROUP BY ALL),
guests AS (
    SELECT order_type, sum(if(ownership = 'OWN', quantity, 0)) AS own,
           sum(if(ownership = 'FR', quantity, 0)) AS fr
    FROM enriched_lines WHERE product_type = 'Visitor' GROUP BY ALL)
SELECT units.*, if(own > 0, 100 * own_quantity / own, NULL) AS own_per_100,
       if(fr > 0, 100 * fr_quantity / fr, NULL) AS fr_per_100,
       100 * fr_per_100 / nullif(own_per_100, 0) AS fr_index
FROM units LEFT JOIN guests USING (order_type)

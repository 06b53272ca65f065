-- uses: checks
SELECT date_trunc('month', business_date)::DATE AS month_start, grouping(region) = 0 AS by_region,
       grouping(ownership) = 0 AS by_ownership, grouping(order_type) = 0 AS by_order_type,
       region, ownership, order_type, count(DISTINCT store) AS store_count, count(*) AS check_count,
       sum(visitors) AS visitors, sum(sales)::DOUBLE AS sales,
       sum(sales)::DOUBLE / nullif(sum(visitors), 0) AS sales_per_visitor
FROM checks GROUP BY month_start, CUBE (region, ownership, order_type)

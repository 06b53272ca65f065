-- uses: consolidated_lines
WITH ranked AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY check_id ORDER BY store, order_type, business_date, hour) AS heading
    FROM consolidated_lines)
SELECT check_id, max(heading) AS heading_count, count(DISTINCT store) AS store_count,
       count(DISTINCT business_date) AS date_count, sum(sales)::DOUBLE AS sales,
       sum(if(heading > 1, sales, 0))::DOUBLE AS moved_sales
FROM ranked GROUP BY check_id HAVING heading_count > 1

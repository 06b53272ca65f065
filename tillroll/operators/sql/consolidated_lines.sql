SELECT store, business_date, hour, check_id, order_type, product,
       coalesce(sum(quantity) FILTER (NOT isnan(quantity)), 0) AS quantity,
       coalesce(sum(sales), 0) AS sales
FROM sales_export
WHERE store IS NOT NULL AND business_date IS NOT NULL AND hour IS NOT NULL
  AND check_id IS NOT NULL AND order_type IS NOT NULL AND product IS NOT NULL
GROUP BY ALL

-- uses: checks
SELECT store, ownership,
       sum(if(order_type = 'Alacarte', sales, 0))::DOUBLE AS alacarte_sales,
       sum(if(order_type = 'Package', sales, 0))::DOUBLE AS package_sales,
       sum(if(order_type = 'Alacarte', visitors, 0)) AS alacarte_visitors,
       sum(if(order_type = 'Package', visitors, 0)) AS package_visitors,
       count(*) FILTER (order_type = 'Alacarte') AS alacarte_checks,
       count(*) FILTER (order_type = 'Package') AS package_checks,
       count(DISTINCT business_date) FILTER (order_type = 'Alacarte') AS alacarte_days_open,
       count(DISTINCT business_date) FILTER (order_type = 'Package') AS package_days_open,
       count(DISTINCT business_date) FILTER (order_type IN ('Alacarte', 'Package')) AS days_open,
       min(check_id) AS first_check_id,
       sum(if(order_type IN ('Alacarte', 'Package'), sales, 0))::DOUBLE AS total_sales,
       sum(if(order_type IN ('Alacarte', 'Package'), visitors, 0)) AS total_visitors,
       count(*) FILTER (order_type IN ('Alacarte', 'Package')) AS total_checks
FROM checks GROUP BY ALL

-- uses: classified_lines
SELECT product, product_type, category, product_group, detail,
       sum(if(ownership = 'OWN' AND order_type = 'Alacarte', quantity, 0))
           AS own_alacarte_quantity,
       sum(if(ownership = 'FR' AND order_type = 'Alacarte', quantity, 0))
           AS fr_alacarte_quantity,
       sum(if(order_type = 'Alacarte', quantity, 0))
           AS total_alacarte_quantity,
       sum(if(ownership = 'OWN' AND order_type = 'Package', quantity, 0))
           AS own_package_quantity,
       sum(if(ownership = 'FR' AND order_type = 'Package', quantity, 0))
           AS fr_package_quantity,
       sum(if(order_type = 'Package', quantity, 0))
           AS total_package_quantity,
       sum(if(ownership = 'OWN' AND order_type = 'Alacarte', sales, 0))::DOUBLE
           AS own_alacarte_sales,
       sum(if(ownership = 'FR' AND order_type = 'Alacarte', sales, 0))::DOUBLE
           AS fr_alacarte_sales,
       sum(if(order_type = 'Alacarte', sales, 0))::DOUBLE
           AS total_alacarte_sales,
       sum(if(ownership = 'OWN' AND order_type = 'Package', sales, 0))::DOUBLE
           AS own_package_sales,
       sum(if(ownership = 'FR' AND order_type = 'Package', sales, 0))::DOUBLE
           AS fr_package_sales,
       sum(if(order_type = 'Package', sales, 0))::DOUBLE
           AS total_package_sales
FROM classified_lines GROUP BY ALL

SELECT *, CASE WHEN order_type_code BETWEEN 1 AND 4 THEN 'Alacarte'
               WHEN order_type_code = 5 THEN 'Package' ELSE 'Undefined' END AS order_type
FROM order_headers

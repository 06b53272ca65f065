SELECT * REPLACE (if(isnan(quantity), NULL, quantity) AS quantity, sales::DOUBLE AS sales)
FROM sales_export

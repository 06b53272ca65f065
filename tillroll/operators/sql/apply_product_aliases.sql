-- uses: enrich_sales
SELECT store, business_date, hour, check_id, order_type, product, quantity, sales FROM enrich_sales

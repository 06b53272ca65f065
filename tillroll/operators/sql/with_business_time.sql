SELECT *, (order_ts - INTERVAL 6 HOUR)::DATE AS business_date, hour(order_ts)::INT AS hour
FROM order_headers

-- uses: hourly_visitors_by_order_type, hourly_visitors_total
SELECT * FROM hourly_visitors_by_order_type WHERE order_type <> 'Total'
UNION ALL SELECT day_group, 'Total', hour, visitors FROM hourly_visitors_total

-- uses: store_months
SELECT m.month_start, m.region, m.ownership, count(*) AS store_count,
       sum(m.amount::DOUBLE / m.days_open) AS daily_sales,
       sum(p.amount::DOUBLE / p.days_open) AS prior_daily_sales,
       if(prior_daily_sales > 0, 100 * daily_sales / prior_daily_sales, NULL) AS growth_index
FROM store_months m
JOIN store_months p ON p.store = m.store AND p.month_start + INTERVAL 1 MONTH = m.month_start
GROUP BY m.month_start, m.region, m.ownership

-- uses: with_store_ratios
SELECT store, row_number() OVER (ORDER BY first_check_id)::INT AS row_no, ownership,
       alacarte_days_open, package_days_open,
       daily_alacarte_visitors, daily_package_visitors, daily_visitors,
       alacarte_sales, package_sales, total_sales,
       alacarte_visitors, package_visitors, total_visitors,
       alacarte_checks, package_checks, total_checks,
       alacarte_visitors_per_check, package_visitors_per_check, total_visitors_per_check
FROM with_store_ratios

-- uses: with_store_totals
SELECT * REPLACE (nullif(total_checks, 0) AS total_checks),
       coalesce(alacarte_visitors / nullif(alacarte_days_open, 0), 0) AS daily_alacarte_visitors,
       coalesce(package_visitors / nullif(package_days_open, 0), 0) AS daily_package_visitors,
       coalesce(alacarte_visitors / nullif(alacarte_checks, 0), 0) AS alacarte_visitors_per_check,
       coalesce(package_visitors / nullif(package_checks, 0), 0) AS package_visitors_per_check,
       coalesce(total_visitors / nullif(total_checks, 0), 0) AS total_visitors_per_check,
       total_visitors / nullif(alacarte_days_open, 0) AS daily_visitors
FROM with_store_totals

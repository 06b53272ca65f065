-- uses: with_store_totals
SELECT store, alacarte_days_open, package_days_open, alacarte_checks, package_checks
FROM with_store_totals

-- uses: with_store_totals
SELECT store, ownership, alacarte_sales, package_sales, alacarte_visitors, package_visitors
FROM with_store_totals

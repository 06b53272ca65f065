-- uses: extract_sales AS sales_export
-- uses: unmatched_products, product_mix, store_mix, store_summary, visitor_summary, hourly_visitors
WITH counts (report, row_count) AS (
    SELECT 'product_mix', count(*) FROM product_mix
    UNION ALL SELECT 'store_mix', count(*) FROM store_mix
    UNION ALL SELECT 'store_summary', count(*) FROM store_summary
    UNION ALL SELECT 'visitor_summary', count(*) FROM visitor_summary
    UNION ALL SELECT 'hourly_visitors', count(*) FROM hourly_visitors)
SELECT * FROM counts WHERE NOT EXISTS (FROM unmatched_products)
UNION ALL SELECT 'unmatched_products', count(*) FROM unmatched_products HAVING count(*) > 0

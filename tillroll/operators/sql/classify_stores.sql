-- uses: consolidate_sales, active_stores
SELECT l.*, s.ownership, s.region
FROM consolidate_sales l LEFT JOIN active_stores s ON lower(s.store) = lower(l.store)

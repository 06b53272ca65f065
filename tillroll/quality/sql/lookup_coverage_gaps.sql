-- uses: enriched_lines, active_products, active_stores
SELECT if(product_matched, 'incomplete_product', 'unknown_product') AS kind, product AS name,
       count(*) AS line_count, sum(sales)::DOUBLE AS sales
FROM enriched_lines WHERE product_type || category || product_group || detail IS NULL GROUP BY ALL
UNION ALL
SELECT if(s.ordinal IS NULL, 'unknown_store', 'incomplete_store'), l.store, count(*), sum(sales)
FROM enriched_lines l LEFT JOIN active_stores s ON lower(s.store) = lower(l.store)
WHERE l.ownership || l.region IS NULL GROUP BY ALL
UNION ALL
SELECT 'unused_product', product, 0, 0 FROM active_products
WHERE lower(product) NOT IN (SELECT lower(product) FROM enriched_lines)
UNION ALL
SELECT 'unused_store', store, 0, 0 FROM active_stores
WHERE lower(store) NOT IN (SELECT lower(store) FROM enriched_lines)

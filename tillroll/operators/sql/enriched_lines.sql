-- uses: consolidated_lines, active_aliases, active_products, active_stores
SELECT l.* REPLACE (coalesce(a.new_name, l.product) AS product),
       p.product_type, p.category, p.product_group, p.detail,
       p.ordinal IS NOT NULL AS product_matched, s.ownership, s.region
FROM consolidated_lines l
LEFT JOIN active_aliases a ON lower(a.old_name) = lower(l.product)
LEFT JOIN active_products p ON lower(p.product) = lower(coalesce(a.new_name, l.product))
LEFT JOIN active_stores s ON lower(s.store) = lower(l.store)

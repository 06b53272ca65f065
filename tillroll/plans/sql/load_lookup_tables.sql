-- uses: active_aliases, active_products, active_stores
WITH graded (lookup, ordinal, name, target, winning_ordinal) AS (
    SELECT 'alias_map', r.ordinal, r.old_name, r.new_name, w.ordinal FROM alias_map r
    LEFT JOIN active_aliases w ON lower(w.old_name) = lower(r.old_name) AND r.new_name IS NOT NULL
    UNION ALL
    SELECT 'product_map', r.ordinal, r.product, NULL, w.ordinal FROM product_map r
    LEFT JOIN active_products w ON lower(w.product) = lower(r.product)
    UNION ALL
    SELECT 'store_map', r.ordinal, r.store, NULL, w.ordinal FROM store_map r
    LEFT JOIN active_stores w ON lower(w.store) = lower(r.store))
SELECT lookup, ordinal, name,
       CASE WHEN name IS NULL THEN 'no_key' WHEN winning_ordinal IS NULL THEN 'no_target'
            WHEN winning_ordinal < ordinal THEN 'shadowed' ELSE 'active' END AS status,
       winning_ordinal,
       if(status = 'active' AND lookup = 'alias_map',
          lower(target) IN (SELECT lower(product) FROM active_products), NULL) AS target_listed
FROM graded

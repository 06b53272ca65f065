-- uses: upsert_order_headers, import_lookup_sheets, period_extracts
WITH corrected AS (
    WITH order_headers AS (SELECT * EXCLUDE (change_id) FROM upsert_order_headers)
    FROM (anew period_extracts)),
run_lines AS MATERIALIZED (
    SELECT 1 AS run_no, * FROM period_extracts UNION ALL SELECT unnest([2, 3]), * FROM corrected),
run_periods AS (SELECT DISTINCT unnest(range(run_no, 4))::INT AS run, month_start FROM run_lines),
given AS (
    SELECT 'alias_map' AS lookup, * RENAME (old_name AS name) FROM alias_map
    UNION ALL BY NAME SELECT 'product_map' AS lookup, * RENAME (product AS name) FROM product_map
    UNION ALL BY NAME SELECT 'store_map' AS lookup, * RENAME (store AS name) FROM store_map),
editions AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (ORDER BY is_given, ordinal) AS ordinal)
    FROM (SELECT unnest([1, 3]) AS run_no, true AS is_given, * FROM given
          UNION ALL BY NAME
          SELECT unnest([2, 3]) AS run_no, false AS is_given, * FROM import_lookup_sheets))
SELECT run AS run_no, r.month_start,
       if(report = 'unmatched_products', 'blocked', 'published') AS status, found.*
FROM run_periods r, LATERAL (
    WITH sales_export AS (
        SELECT * EXCLUDE (run_no, month_start) FROM run_lines l
        WHERE l.run_no = r.run AND l.month_start = r.month_start),
    edition AS (FROM editions WHERE run_no = r.run),
    alias_map AS (
        SELECT ordinal, name AS old_name, new_name FROM edition WHERE lookup = 'alias_map'),
    product_map AS (
        SELECT ordinal, name AS product, product_type, category, product_group, detail
        FROM edition WHERE lookup = 'product_map'),
    store_map AS (
        SELECT ordinal, name AS store, region, ownership FROM edition WHERE lookup = 'store_map')
    FROM (anew report_figures)) found

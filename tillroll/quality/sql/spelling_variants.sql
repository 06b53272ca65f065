-- uses: enriched_lines
WITH spellings (kind, spelling, line_count, sales) AS (
    SELECT 'product', product, count(*), sum(sales)::DOUBLE FROM enriched_lines GROUP BY product
    UNION ALL
    SELECT 'store', store, count(*), sum(sales)::DOUBLE FROM enriched_lines GROUP BY store)
SELECT kind, spelling,
       first(spelling) OVER (PARTITION BY kind, lower(spelling) ORDER BY line_count DESC, spelling)
           AS preferred,
       line_count, sales
FROM spellings QUALIFY count(*) OVER (PARTITION BY kind, lower(spelling)) > 1

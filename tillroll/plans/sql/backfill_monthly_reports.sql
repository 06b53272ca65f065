-- uses: period_extracts, active_aliases, active_products, active_stores
WITH lines AS (
    SELECT l.* REPLACE (coalesce(a.new_name, l.product) AS product),
           p.ordinal IS NOT NULL AS matched,
           product_type || category || product_group || detail || ownership IS NOT NULL AS in_mix
    FROM period_extracts l
    LEFT JOIN active_aliases a ON lower(a.old_name) = lower(l.product)
    LEFT JOIN active_products p ON lower(p.product) = lower(coalesce(a.new_name, l.product))
    LEFT JOIN active_stores s ON lower(s.store) = lower(l.store)
    WHERE l.store IS NOT NULL AND l.product IS NOT NULL),
names AS (
    SELECT month_start, count(DISTINCT product) FILTER (NOT matched) AS unmatched,
           count(DISTINCT product) FILTER (in_mix) AS products
    FROM lines GROUP BY ALL),
headings AS (
    SELECT *, sign(isodow(business_date) - 5) AS day_group FROM lines
    QUALIFY row_number() OVER (
        PARTITION BY month_start, check_id ORDER BY store, order_type, business_date, hour) = 1),
check_rows AS (
    SELECT month_start, count(DISTINCT store) AS stores,
           count(DISTINCT (day_group, order_type, hour))
               + count(DISTINCT (day_group, hour)) AS hours
    FROM headings GROUP BY ALL),
totals AS (
    SELECT month_start, count(*) AS line_count, coalesce(sum(sales), 0) AS sales
    FROM period_extracts GROUP BY ALL)
SELECT month_start, if(unmatched > 0, 'blocked', 'published') AS status, line_count, sales,
       coalesce(unmatched, 0) AS unmatched_count,
       if(unmatched > 0, NULL, coalesce(products, 0)) AS product_rows,
       if(unmatched > 0, NULL, coalesce(stores, 0)) AS store_rows,
       if(unmatched > 0, NULL, coalesce(hours, 0)) AS hourly_rows
FROM totals LEFT JOIN names USING (month_start) LEFT JOIN check_rows USING (month_start)

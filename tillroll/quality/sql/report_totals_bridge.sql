-- uses: enriched_lines, checks
SELECT l.store,
       CASE WHEN NOT product_matched THEN 'unmatched_product'
            WHEN product_type || category || product_group || detail IS NULL THEN 'blank_attribute'
            WHEN l.ownership IS NULL THEN 'no_ownership'
            WHEN l.order_type NOT IN ('Alacarte', 'Package') THEN 'other_order_type'
            ELSE 'counted' END AS mix_status,
       c.order_type IN ('Alacarte', 'Package') AS in_store_summary,
       count(*) AS line_count, sum(quantity) AS quantity, sum(l.sales)::DOUBLE AS sales
FROM enriched_lines l JOIN checks c USING (check_id) GROUP BY ALL

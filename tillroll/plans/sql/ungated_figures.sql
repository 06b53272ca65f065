-- uses: product_mix, store_mix, store_summary, visitor_summary, hourly_visitors
WITH figures (report, key_1, key_2, key_3, measure, value) AS (
    SELECT 'product_mix_report', product, '', '', measure, value
    FROM product_mix UNPIVOT (value FOR measure IN (COLUMNS('_(quantity|sales)$')))
    UNION ALL
    SELECT 'store_mix_report', product, order_type, store, measure, value
    FROM store_mix UNPIVOT (value FOR measure IN (quantity, sales))
    UNION ALL
    SELECT 'store_summary_report', store, '', '', measure, value
    FROM (SELECT store, COLUMNS(* EXCLUDE (store, ownership))::DOUBLE FROM store_summary)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (store))))
    UNION ALL
    SELECT 'visitor_summary_report', party_size, '', '', measure, value
    FROM (SELECT party_size, COLUMNS(* EXCLUDE (party_size))::DOUBLE FROM visitor_summary)
    UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (party_size))))
    UNION ALL
    SELECT 'hourly_visitors_report', day_group, order_type, hour::VARCHAR, 'visitors', visitors
    FROM hourly_visitors)
SELECT * FROM figures

SELECT source_db, order_key, change_id, changed_ts, amount_due, header_deleted,
       count(*) OVER same_order AS change_count,
       count(*) FILTER (header_deleted <> 0) OVER same_order AS void_count
FROM (SELECT DISTINCT * FROM header_changes)
WINDOW same_order AS (PARTITION BY source_db, order_key)
QUALIFY row_number() OVER (same_order ORDER BY changed_ts DESC, change_id DESC) = 1

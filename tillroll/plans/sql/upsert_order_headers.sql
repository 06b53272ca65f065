SELECT order_key, source_db, order_ts, order_type_code, amount_due, sub_total, header_deleted,
       change_id
FROM header_changes
QUALIFY row_number() OVER (
    PARTITION BY source_db, order_key ORDER BY changed_ts DESC, change_id DESC) = 1
UNION ALL
SELECT *, NULL FROM order_headers ANTI JOIN header_changes USING (source_db, order_key)

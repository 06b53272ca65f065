WITH orders AS (
    SELECT source_db, order_key,
           max(CASE WHEN header_deleted = 0 AND month(order_ts - INTERVAL 6 HOUR) = 6 THEN 3
                    WHEN header_deleted = 0 THEN 2 ELSE 1 END) AS best_header
    FROM order_headers GROUP BY ALL)
SELECT source_db, branch_id,
       CASE WHEN best_header IS NULL THEN 'no_header'
            WHEN best_header = 1 THEN 'header_deleted'
            WHEN best_header = 2 THEN 'other_month'
            WHEN line_deleted IS DISTINCT FROM 0 THEN 'line_deleted'
            WHEN line_ts IS NULL OR line_ts < '2023-06-01' OR line_ts > '2023-07-02'
                THEN 'outside_window'
            WHEN known IS NULL THEN 'no_branch'
            ELSE 'kept' END AS outcome,
       count(*) AS line_count, round(coalesce(sum(extended_price), 0), 2) AS gross
FROM order_lines
LEFT JOIN orders USING (source_db, order_key)
LEFT JOIN (SELECT DISTINCT source_db, branch_id, true AS known FROM branches)
    USING (source_db, branch_id)
GROUP BY ALL

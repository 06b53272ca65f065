WITH marked AS (
    SELECT *, line_ts > INTERVAL 60 MINUTE
                + lag(line_ts) OVER (PARTITION BY source_db, branch_id ORDER BY line_ts) AS starts
    FROM order_lines WHERE line_deleted = 0 AND branch_id IS NOT NULL AND line_ts IS NOT NULL),
numbered AS (
    SELECT *, sum(if(starts, 1, 0)) OVER (PARTITION BY source_db, branch_id ORDER BY line_ts)
                  AS session_no
    FROM marked)
SELECT source_db, branch_id, min(line_ts) AS session_start, max(line_ts) AS session_end,
       count(*) AS line_count, round(coalesce(sum(extended_price), 0), 2) AS gross
FROM numbered GROUP BY source_db, branch_id, session_no

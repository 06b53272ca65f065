WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, line_ts) - to_minutes(unnest([0, 15, 30, 45]))
                  AS period_start
    FROM order_lines WHERE branch_id IS NOT NULL AND line_ts IS NOT NULL)
SELECT source_db, branch_id, period_start, count(*) FILTER (line_deleted = 0) AS live_lines,
       count(*) FILTER (line_deleted IS DISTINCT FROM 0) AS void_lines,
       round(coalesce(sum(extended_price) FILTER (line_deleted = 0), 0), 2) AS gross
FROM placed GROUP BY ALL

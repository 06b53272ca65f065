WITH h AS (
    SELECT source_db, order_key, count(*) AS n, min(sub_total) AS stated,
           min(header_deleted) AS flag
    FROM order_headers WHERE order_key IS NOT NULL GROUP BY ALL),
l AS (
    SELECT source_db, order_key, count(*) AS n, round(sum(extended_price), 2) AS total
    FROM order_lines WHERE order_key IS NOT NULL AND line_deleted = 0 GROUP BY ALL)
SELECT source_db, order_key,
       CASE WHEN h.n IS NULL THEN 'no_header'
            WHEN h.n > 1 THEN 'many_headers'
            WHEN flag = 0 AND l.n IS NULL THEN 'no_lines'
            WHEN flag = 0 AND stated IS NULL THEN 'no_sub_total'
            WHEN flag = 0 AND abs(stated - coalesce(total, 0)) > 0.005 THEN 'mismatch' END AS issue,
       coalesce(h.n, 0) AS header_rows, coalesce(l.n, 0) AS live_lines,
       if(h.n = 1, stated, NULL) AS sub_total, coalesce(total, 0) AS line_total
FROM h FULL JOIN l USING (source_db, order_key) WHERE issue IS NOT NULL

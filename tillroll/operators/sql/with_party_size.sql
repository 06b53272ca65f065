-- uses: rollup_checks
SELECT *, CASE WHEN visitors IN (0, 1, 2, 3, 4) THEN visitors::INT || ' Visitors'
               WHEN visitors > 4 THEN '4+ Visitors' END AS party_size
FROM rollup_checks

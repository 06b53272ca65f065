-- uses: checks
SELECT visitors, count(*) AS check_count, count(*) FILTER (soup > 0) AS soup_checks,
       count(*) FILTER (soup > 0 AND beverage > 0) AS both_checks,
       coalesce(100 * both_checks / nullif(soup_checks, 0), 0) AS attach_pct
FROM checks GROUP BY visitors

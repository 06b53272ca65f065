-- uses: checks
SELECT visitors, count(*) AS check_count, count(*) FILTER (dessert > 0) AS dessert_checks,
       count(*) FILTER (dessert > 0 AND hot_drink > 0) AS both_checks,
       coalesce(100 * both_checks / nullif(dessert_checks, 0), 0) AS attach_pct
FROM checks GROUP BY visitors

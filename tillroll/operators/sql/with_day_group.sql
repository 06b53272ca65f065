-- uses: rollup_checks
SELECT *, CASE WHEN isodow(business_date) < 5 THEN 'Weekday'
               WHEN isodow(business_date) = 5 THEN 'Friday' ELSE 'Weekend' END AS day_group
FROM rollup_checks

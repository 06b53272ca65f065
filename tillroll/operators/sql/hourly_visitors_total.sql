-- uses: with_day_group
SELECT day_group, hour, sum(visitors) AS visitors FROM with_day_group GROUP BY ALL

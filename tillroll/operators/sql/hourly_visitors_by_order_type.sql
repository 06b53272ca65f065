-- uses: with_day_group
SELECT day_group, order_type, hour, sum(visitors) AS visitors FROM with_day_group GROUP BY ALL

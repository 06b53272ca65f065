-- uses: with_day_group
WITH spans AS (
    SELECT store, day_group, start,
           sum(if((hour + 18) % 24 BETWEEN start AND start + 2, visitors, 0)) AS peak_visitors,
           sum(visitors) AS total_visitors, count(DISTINCT business_date) AS days_open
    FROM (SELECT *, unnest(range(22)) AS start FROM with_day_group WHERE hour BETWEEN 0 AND 23)
    GROUP BY store, day_group, start)
SELECT store, day_group, ((start + 6) % 24)::INT AS start_hour, peak_visitors, total_visitors,
       days_open, peak_visitors / days_open AS daily_peak_visitors
FROM spans
QUALIFY row_number() OVER (PARTITION BY store, day_group ORDER BY peak_visitors DESC, start) = 1

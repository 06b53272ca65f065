-- uses: checks
WITH calendar AS (
    SELECT store,
           unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
               AS business_date
    FROM checks GROUP BY store),
days AS (
    SELECT store, business_date, count(check_id) AS check_count,
           coalesce(sum(visitors), 0) AS visitors, coalesce(sum(sales), 0) AS amount
    FROM calendar LEFT JOIN checks USING (store, business_date) GROUP BY ALL)
SELECT store, business_date, check_count, visitors, amount::DOUBLE AS sales,
       sum(amount) OVER (by_date RANGE INTERVAL 6 DAY PRECEDING)::DOUBLE AS sales_7d,
       (lag(amount, 7) OVER by_date)::DOUBLE AS sales_week_before,
       sum(amount) OVER (PARTITION BY store, last_day(business_date) ORDER BY business_date)::DOUBLE
           AS sales_month_to_date
FROM days WINDOW by_date AS (PARTITION BY store ORDER BY business_date)

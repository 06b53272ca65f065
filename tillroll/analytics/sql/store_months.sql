-- uses: checks
SELECT date_trunc('month', business_date)::DATE AS month_start, store, region, ownership,
       sum(sales) AS amount, count(DISTINCT business_date) AS days_open
FROM checks GROUP BY ALL

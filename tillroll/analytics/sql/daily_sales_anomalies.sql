-- uses: consolidated_lines
WITH days AS (
    SELECT store, business_date,
           ['Weekday', 'Friday', 'Weekend'][2 + sign(isodow(business_date) - 5)] AS day_group,
           sum(sales)::DOUBLE AS sales
    FROM consolidated_lines GROUP BY ALL),
centres AS (
    SELECT store, day_group, median(sales) AS median_sales
    FROM days GROUP BY ALL HAVING count(*) >= 8),
spreads AS (
    SELECT store, day_group, median_sales, median(abs(sales - median_sales)) AS mad
    FROM days JOIN centres USING (store, day_group) GROUP BY ALL)
SELECT days.*, median_sales, mad, 0.6745 * (sales - median_sales) / mad AS score
FROM days JOIN spreads USING (store, day_group) WHERE mad > 0 AND abs(score) > 3.5

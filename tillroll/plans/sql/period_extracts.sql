-- uses: net_sales_lines
WITH candidates AS (
    SELECT *, (date_trunc('month', line_ts) - to_months(unnest([0, 1])))::DATE AS month_start
    FROM net_sales_lines)
SELECT * EXCLUDE (line_ts) FROM candidates
WHERE line_ts <= month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY
  AND month(business_date) = month(month_start)

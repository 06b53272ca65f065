-- uses: rollup_checks
SELECT check_id, store, date_trunc('month', business_date)::DATE AS month_start,
       row_number() OVER (stratum ORDER BY sha256(check_id::VARCHAR))::INT AS draw_no,
       business_date, sales, count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM rollup_checks WINDOW stratum AS (PARTITION BY store, last_day(business_date))
QUALIFY draw_no <= 20

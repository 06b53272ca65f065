-- uses: period_extracts
SELECT * FROM period_extracts WHERE month_start = DATE '2023-07-01'

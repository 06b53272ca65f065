-- uses: consolidated_lines
SELECT store, lag(business_date) OVER (PARTITION BY store ORDER BY business_date) + 1 AS gap_start,
       business_date - 1 AS gap_end, (business_date - gap_start)::INT AS gap_days
FROM (SELECT DISTINCT store, business_date FROM consolidated_lines) QUALIFY gap_days > 0

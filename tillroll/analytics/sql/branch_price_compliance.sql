-- uses: priced_lines, day_prices
SELECT source_db, branch_id, date_trunc('month', business_date)::DATE AS month_start,
       count(*) AS line_count, count(*) FILTER (cents > list_cents) AS lines_above,
       count(*) FILTER (cents < list_cents) AS lines_below,
       sum(quantity * greatest(cents - list_cents, 0)) / 100 AS overcharged,
       sum(quantity * greatest(list_cents - cents, 0)) / 100 AS undercharged
FROM priced_lines JOIN day_prices USING (item_text, business_date) GROUP BY ALL

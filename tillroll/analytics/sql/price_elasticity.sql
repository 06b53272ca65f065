-- uses: priced_lines, day_prices
WITH shares AS (
    SELECT item_text, business_date,
           sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY business_date) AS share
    FROM priced_lines GROUP BY item_text, business_date)
SELECT item_text, count(*) AS day_count, count(DISTINCT list_cents) AS price_count,
       regr_slope(ln(share), ln(list_cents / 100)) AS elasticity,
       regr_intercept(ln(share), ln(list_cents / 100)) AS intercept
FROM shares JOIN day_prices USING (item_text, business_date) WHERE list_cents > 0
GROUP BY item_text HAVING day_count >= 10 AND price_count >= 2

-- uses: day_prices
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_text ORDER BY business_date)
            - row_number() OVER (PARTITION BY item_text, list_cents ORDER BY business_date) AS run
    FROM day_prices)
SELECT item_text, min(business_date) AS valid_from,
       lead(min(business_date)) OVER (PARTITION BY item_text ORDER BY min(business_date)) - 1
           AS valid_to,
       list_cents / 100 AS unit_price, count(*) AS days_seen
FROM runs GROUP BY item_text, list_cents, run

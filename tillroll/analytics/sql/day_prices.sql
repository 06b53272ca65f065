-- uses: priced_lines
SELECT item_text, business_date, cents AS list_cents
FROM priced_lines GROUP BY item_text, business_date, cents
QUALIFY row_number() OVER (PARTITION BY item_text, business_date ORDER BY count(*) DESC, cents) = 1

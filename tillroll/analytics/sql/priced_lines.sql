SELECT *, (line_ts - INTERVAL 6 HOUR)::DATE AS business_date,
       round(round(100 * extended_price / quantity, 6)) AS cents
FROM order_lines
WHERE line_deleted = 0 AND item_text IS NOT NULL AND line_ts IS NOT NULL
  AND quantity > 0 AND extended_price > 0

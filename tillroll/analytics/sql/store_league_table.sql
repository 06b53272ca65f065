-- uses: store_months
WITH ranked AS (
    SELECT month_start, store, region, amount::DOUBLE AS sales,
           rank() OVER (PARTITION BY month_start ORDER BY amount DESC)::INT AS chain_rank,
           rank() OVER (PARTITION BY month_start, region ORDER BY amount DESC)::INT AS region_rank
    FROM store_months)
SELECT m.*, p.chain_rank AS prior_chain_rank
FROM ranked m
LEFT JOIN ranked p ON p.store = m.store AND p.month_start + INTERVAL 1 MONTH = m.month_start

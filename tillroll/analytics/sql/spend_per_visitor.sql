-- uses: rollup_checks
SELECT store, order_type, count(*) AS check_count, sum(sales) / sum(visitors) AS overall_spend,
       quantile_cont(sales / visitors, 0.25) AS p25, quantile_cont(sales / visitors, 0.5) AS p50,
       quantile_cont(sales / visitors, 0.75) AS p75, quantile_cont(sales / visitors, 0.95) AS p95
FROM rollup_checks WHERE visitors > 0 GROUP BY ALL

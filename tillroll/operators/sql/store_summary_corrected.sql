-- uses: store_summary, with_store_totals
SELECT s.* REPLACE (coalesce(s.total_visitors / nullif(t.days_open, 0), 0) AS daily_visitors,
                    t.total_checks AS total_checks),
       t.days_open
FROM store_summary s JOIN with_store_totals t ON t.store = s.store

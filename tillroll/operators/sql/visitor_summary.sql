-- uses: visitor_summary_corrected, soup_beverage_attach_rate
SELECT * REPLACE (
    CASE party_size
        WHEN 'Total' THEN 0
        WHEN '4+ Visitors'
            THEN coalesce((SELECT attach_pct FROM soup_beverage_attach_rate WHERE visitors = 5), 0)
        ELSE soup_beverage_pct
    END AS soup_beverage_pct)
FROM visitor_summary_corrected

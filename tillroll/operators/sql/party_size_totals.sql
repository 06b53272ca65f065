-- uses: visitor_summary_corrected
SELECT * EXCLUDE (soup_beverage_pct) FROM visitor_summary_corrected

-- uses: enriched_lines
SELECT DISTINCT product FROM enriched_lines WHERE NOT product_matched

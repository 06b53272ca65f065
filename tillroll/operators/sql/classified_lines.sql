-- uses: enriched_lines
SELECT * FROM enriched_lines
WHERE product_type IS NOT NULL AND category IS NOT NULL AND product_group IS NOT NULL
  AND detail IS NOT NULL AND ownership IS NOT NULL

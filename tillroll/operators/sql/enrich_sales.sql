-- uses: enriched_lines
SELECT * REPLACE (sales::DOUBLE AS sales) FROM enriched_lines

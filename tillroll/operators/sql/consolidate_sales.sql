-- uses: consolidated_lines
SELECT * REPLACE (sales::DOUBLE AS sales) FROM consolidated_lines

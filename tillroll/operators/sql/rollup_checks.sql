-- uses: checks
SELECT * REPLACE (sales::DOUBLE AS sales) FROM checks

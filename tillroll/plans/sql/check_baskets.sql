-- uses: baskets
SELECT * REPLACE (sales::DOUBLE AS sales) FROM baskets

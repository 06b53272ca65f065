-- uses: enrich_sales
SELECT * EXCLUDE (ownership, region) FROM enrich_sales

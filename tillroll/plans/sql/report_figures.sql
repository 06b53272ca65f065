-- uses: unmatched_products, ungated_figures
SELECT * FROM ungated_figures WHERE NOT EXISTS (FROM unmatched_products)
UNION ALL SELECT 'unmatched_products', product, '', '', '', NULL FROM unmatched_products

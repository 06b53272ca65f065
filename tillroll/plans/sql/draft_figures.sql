-- uses: unmatched_products, ungated_figures
SELECT * FROM ungated_figures
UNION ALL SELECT 'unmatched_products', product, '', '', '', NULL FROM unmatched_products

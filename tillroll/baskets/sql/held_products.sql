-- uses: baskets
SELECT check_id, product FROM baskets WHERE quantity > 0

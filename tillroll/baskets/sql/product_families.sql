-- uses: product_pair_affinity
WITH RECURSIVE partners (product, partner, lift) AS (
    SELECT product_a, product_b, lift FROM product_pair_affinity
    UNION ALL SELECT product_b, product_a, lift FROM product_pair_affinity),
choices AS (
    SELECT product, first(partner ORDER BY lift DESC, partner) AS best_partner
    FROM partners GROUP BY product),
links (here, there) AS (
    SELECT product, best_partner FROM choices UNION SELECT best_partner, product FROM choices),
reach (product, best_partner, member) AS (
    SELECT product, best_partner, product FROM choices
    UNION SELECT product, best_partner, there FROM reach JOIN links ON here = member)
SELECT product, best_partner, min(member) AS family, count(*) AS family_size FROM reach GROUP BY ALL

-- uses: enriched_lines
WITH mixes AS (
    SELECT store, product, sum(quantity) AS units
    FROM enriched_lines WHERE product_matched GROUP BY ALL HAVING units > 0),
scaled AS (
    SELECT *, units / sqrt(sum(units * units) OVER (PARTITION BY store)) AS weight FROM mixes),
cosines AS (
    SELECT a.store, b.store AS neighbour, sum(a.weight * b.weight) AS similarity
    FROM scaled a JOIN scaled b ON a.product = b.product AND a.store <> b.store GROUP BY ALL)
SELECT store,
       row_number() OVER (PARTITION BY store ORDER BY round(similarity, 9) DESC, neighbour)::INT
           AS neighbour_rank,
       neighbour, similarity
FROM cosines QUALIFY neighbour_rank <= 3

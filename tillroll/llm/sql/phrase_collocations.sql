WITH pieces AS (
    SELECT lang, row_number() OVER () AS piece, regexp_extract_all(text, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS text
          FROM documents)),
starts AS MATERIALIZED (
    SELECT lang, list(word) OVER (
               PARTITION BY piece ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM (SELECT lang, piece, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM pieces)),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
frequent AS MATERIALIZED (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(ahead) + 1)) AS size FROM starts)
    GROUP BY ALL HAVING f >= 100),
nested AS (
    SELECT lang, words[i:j] AS words, f
    FROM (SELECT *, unnest(range(i, len(words) + 1)) AS j
          FROM (SELECT *, unnest(range(1, len(words))) AS i FROM frequent))
    WHERE j - i + 1 < len(words)),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k
          FROM frequent ANTI JOIN nested USING (lang, words, f)) c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000

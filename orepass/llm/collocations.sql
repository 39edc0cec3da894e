-- The 2000 strongest collocations of 2 or 3 words per language, by counting all phrases of the texts.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS w FROM pieces
), occurrences AS (
    SELECT lang, w[i:i + size - 1] AS phrase
    FROM (SELECT lang, w, size, unnest(range(1, len(w) - size + 2)) AS i FROM words, (SELECT unnest([1, 2, 3]) AS size))
), counts AS (
    SELECT lang, phrase, count(*)::HUGEINT AS f FROM occurrences GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, f AS a FROM counts WHERE len(phrase) > 1 AND f >= 10
), cuts AS (
    SELECT c.lang, c.phrase, c.a, k, l.f AS l, r.f AS r, 1000000 * c.a * c.a // (l.f * r.f) AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS k FROM candidates) c
    JOIN counts l ON l.lang = c.lang AND l.phrase = c.phrase[1:k]
    JOIN counts r ON r.lang = c.lang AND r.phrase = c.phrase[k + 1:]
), scored AS (
    SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), kept AS (
    SELECT * FROM scored s
    WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.lang = s.lang AND len(c.phrase) > len(s.phrase) AND 100 * c.a >= 50 * s.a
                      AND (c.phrase[1:2] = s.phrase OR c.phrase[2:3] = s.phrase))
), totals AS (
    SELECT lang, sum(f) AS n FROM counts WHERE len(phrase) = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(phrase, ' ')) AS rank,
       array_to_string(phrase, ' ') AS phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000

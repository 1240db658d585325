"""DuckDB equivalents of the queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = first(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW equal AS (
    PARTITION BY content ORDER BY code_points DESC, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
               )) AS piece
        FROM documents
    )
),
windows AS (
    SELECT lang, unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third FROM pieces
),
counts AS (
    SELECT lang, size, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([1, 2, 3]) AS size,
               unnest([first, first || ' ' || second, first || ' ' || second || ' ' || third]) AS phrase
        FROM windows
    )
    WHERE phrase IS NOT NULL GROUP BY ALL
),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 10),
cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
),
longer AS (
    SELECT lang, unnest([words[1] || ' ' || words[2], words[2] || ' ' || words[3]]) AS phrase, f
    FROM candidates WHERE size = 3
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN totals USING (lang)
WHERE NOT EXISTS (FROM longer WHERE longer.lang = cuts.lang AND longer.phrase = cuts.phrase AND 100 * f >= 50 * a)
QUALIFY rank <= 2000
"""

WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
windows AS (SELECT lang, unnest([words[i : i + 3] FOR i IN range(1, len(words) + 1)]) AS words FROM pieces),
counts AS MATERIALIZED (
    SELECT lang, words[1 : size] AS words, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS size FROM windows)
    GROUP BY 1, 2
    HAVING a >= 30
),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
scored AS (
    SELECT cuts.lang, cuts.words, cuts.a, head.a AS l, rest.a AS r,
           (2000000 * cuts.a::HUGEINT // (head.a + rest.a))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[1 : k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1 : 4]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
),
parts AS (
    SELECT lang, a, len(words) AS size, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part
    FROM counts
),
survivors AS (
    SELECT scored.*, array_to_string(words, ' ') AS phrase
    FROM scored
    ANTI JOIN parts
        ON parts.lang = scored.lang AND part = words AND size > len(words) AND 100 * parts.a >= 80 * scored.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM survivors JOIN totals USING (lang)
QUALIFY rank <= 2000

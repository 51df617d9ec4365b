-- Each language's 2,000 most cohesive phrases of two to four words, without those that a longer phrase accounts for.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 5) AS sizes(size)
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS MATERIALIZED (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), covers AS (
    SELECT lang, words[start : start + size - 1] AS inner_words, max(a) AS longer
    FROM candidates, range(1, 4) AS starts(start), range(2, 4) AS sizes(size)
    WHERE size < len(words) AND start + size - 1 <= len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS cut FROM candidates
), scored AS (
    SELECT cuts.*, head.f AS l, tail.f AS r, (2000000 * a::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1
), kept AS (
    SELECT scored.*, array_to_string(words, ' ') AS phrase
    FROM scored ANTI JOIN covers ON covers.lang = scored.lang AND inner_words = words AND 100 * longer >= 80 * a
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000

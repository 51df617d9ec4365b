-- How often each lemma 1- to 3-gram occurs in each text.
-- Uses: text_words
SELECT evidence_id, term, count(*)::INT AS n
FROM (
    SELECT evidence_id, unnest([lemma, lemma || ' ' || second, lemma || ' ' || second || ' ' || third]) AS term
    FROM (
        SELECT evidence_id, lemma, lead(lemma) OVER in_text AS second, lead(lemma, 2) OVER in_text AS third
        FROM text_words
        WHERE length(lemma) > 1
        WINDOW in_text AS (PARTITION BY evidence_id ORDER BY place)
    )
)
WHERE term IS NOT NULL
GROUP BY evidence_id, term

-- The stem of each word of the reviews, and a word to display for it.
-- Uses: text_words
SELECT
    word, stem, n, (sum(n) OVER (PARTITION BY stem))::BIGINT AS stem_n,
    first_value(word) OVER (PARTITION BY stem ORDER BY first_seen) AS display_word
FROM (
    SELECT
        word, regexp_replace(word, '^(.{3,}?)(ing|ed|es|ly|s)$', '\1') AS stem, count(*) AS n,
        min({'text': evidence_id, 'place': place}) AS first_seen
    FROM text_words
    WHERE word IS NOT NULL AND evidence_id LIKE 'r:%'
    GROUP BY word
)

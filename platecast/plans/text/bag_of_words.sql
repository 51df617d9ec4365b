-- The counts of the vocabulary words in each text.
-- Uses: text_words, posts
SELECT evidence_id, word, (dense_rank() OVER (ORDER BY word) - 1)::INT AS word_index, n
FROM (
    SELECT evidence_id, word, count(*)::INT AS n, count(*) OVER (PARTITION BY word) AS doc_count
    FROM text_words
    WHERE NOT is_stop AND length(word) > 1
    GROUP BY evidence_id, word
)
WHERE doc_count BETWEEN 2 AND 0.9 * (SELECT count(text) FROM posts)

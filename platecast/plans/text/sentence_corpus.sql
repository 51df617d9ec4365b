-- The distinct lemmatised sentences.
-- Uses: sentence_words, posts
SELECT sentence, n_words, count(DISTINCT text) AS n_texts
FROM (
    SELECT evidence_id, string_agg(lemma, ' ' ORDER BY place) AS sentence, count(*)::INT AS n_words
    FROM sentence_words
    GROUP BY evidence_id, piece
)
JOIN posts USING (evidence_id)
GROUP BY sentence, n_words

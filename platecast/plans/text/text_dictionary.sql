-- Each review and tip with the code, uses, lemmas and sentiment of its text.
-- Uses: posts, lemma_texts, text_polarity, text_valence
SELECT
    evidence_id, if(text IS NULL, NULL, dense_rank() OVER (ORDER BY text NULLS LAST) - 1) AS text_code,
    if(text IS NULL, NULL, count(*) OVER (PARTITION BY text)) AS n_uses, lemma_text, polarity, subjectivity,
    neg, neu, pos, compound
FROM posts
LEFT JOIN lemma_texts USING (evidence_id)
LEFT JOIN text_polarity USING (evidence_id)
LEFT JOIN text_valence USING (evidence_id)

-- The texts tied at each topic's highest score.
-- Uses: lemma_spellings, topic_cosines
SELECT topic, evidence_id, score, count(*) OVER (PARTITION BY topic) AS n_tied
FROM (
    SELECT topic, evidence_id, greatest(max(cosine), 0) AS score, max(score) OVER (PARTITION BY topic) AS highest
    FROM lemma_spellings JOIN topic_cosines USING (word)
    GROUP BY topic, evidence_id
)
WHERE highest > 0 AND score >= highest - 1e-6

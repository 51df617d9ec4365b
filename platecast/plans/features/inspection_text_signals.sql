-- Tone, length and topic hits of each look-back text.
-- Uses: lookback_frame, text_polarity, text_valence, topic_hits, posts
SELECT
    inspection_id, recency_rank, evidence_id, polarity, subjectivity, neg, neu, pos, compound, n_bytes, hits,
    ln(1 + age_days) AS log_age, ln(1.0 + useful) AS log_useful
FROM lookback_frame
JOIN text_polarity USING (evidence_id)
JOIN text_valence USING (evidence_id)
JOIN (
    SELECT evidence_id, n_bytes, list(coalesce(hits, 0) ORDER BY topic) AS hits
    FROM (SELECT evidence_id, strlen(text)::INT AS n_bytes, word AS topic FROM posts, lexicon WHERE is_topic)
    LEFT JOIN topic_hits USING (evidence_id, topic)
    GROUP BY evidence_id, n_bytes
) USING (evidence_id)

-- The words of each text that are close to each topic.
-- Uses: lemma_spellings, topic_cosines, posts
SELECT
    evidence_id, topic, count(*)::INT AS hits, (count(*) FILTER (cosine > 0.6))::INT AS strong_hits,
    count(*) / any_value(strlen(text)) AS rate
FROM lemma_spellings JOIN topic_cosines USING (word) JOIN posts USING (evidence_id)
WHERE cosine > 0.4
GROUP BY evidence_id, topic

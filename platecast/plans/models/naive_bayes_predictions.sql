-- Multinomial naive Bayes on the words of the look-back year.
-- Uses: inspection_scores, lookback_frame, bag_of_words
WITH counts AS MATERIALIZED (
    SELECT inspection_id, word, sum(n) AS n FROM lookback_frame JOIN bag_of_words USING (evidence_id) GROUP BY ALL
), seen AS MATERIALIZED (
    SELECT level, actual AS class, word, sum(n) AS in_class
    FROM counts JOIN inspection_scores USING (inspection_id) WHERE NOT held_out GROUP BY ALL
), classes AS (
    SELECT level, class, prior, coalesce(words, 0) + (SELECT count(DISTINCT word) FROM bag_of_words) AS mass
    FROM (
        SELECT level, actual AS class, count(*) / sum(count(*)) OVER (PARTITION BY level) AS prior
        FROM inspection_scores WHERE NOT held_out GROUP BY level, actual
    )
    LEFT JOIN (SELECT level, class, sum(in_class) AS words FROM seen GROUP BY ALL) USING (level, class)
)
SELECT
    inspection_id, level, actual, class AS predicted,
    ln(prior) + coalesce(sum(n * ln((coalesce(in_class, 0) + 1) / mass)), 0) AS log_score
FROM (FROM inspection_scores WHERE held_out)
LEFT JOIN classes USING (level)
LEFT JOIN counts USING (inspection_id)
LEFT JOIN seen USING (level, class, word)
GROUP BY inspection_id, level, actual, class, prior
QUALIFY row_number() OVER (PARTITION BY inspection_id, level ORDER BY log_score DESC, class) = 1

-- How far each piece of look-back evidence can be trusted.
-- Uses: lookback_frame, author_tenure, text_polarity
SELECT
    inspection_id, recency_rank, evidence_id, 1 - subjectivity AS objectivity,
    ln(1 + 3.0 * useful + 2.0 * funny + cool) AS vote_score, activity, activity / (average_stars + 0.1) AS anger,
    (1 - subjectivity) * activity AS trust
FROM (
    SELECT
        *, review_count / nullif(max(review_count) OVER (), 0) / (1.1 - tenure / max(tenure) OVER ())
            + if(len(elite) > 0, 1, 0) AS activity
    FROM lookback_frame
    JOIN (SELECT evidence_id, if(tenure_days = 0, 1, tenure_days) AS tenure FROM author_tenure) USING (evidence_id)
    LEFT JOIN text_polarity USING (evidence_id)
    LEFT JOIN reviewers USING (user_id)
)

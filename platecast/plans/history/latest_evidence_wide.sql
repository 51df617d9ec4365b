-- The three latest pieces of evidence side by side.
-- Uses: lookback_frame
SELECT
    a.inspection_id,
    a.evidence_id AS evidence_id_0, a.age_days AS age_days_0, a.stars AS stars_0, a.useful AS useful_0,
    b.evidence_id AS evidence_id_1, b.age_days AS age_days_1, b.stars AS stars_1, b.useful AS useful_1,
    c.evidence_id AS evidence_id_2, c.age_days AS age_days_2, c.stars AS stars_2, c.useful AS useful_2,
    latest_stars, latest_user_id
FROM (FROM lookback_frame WHERE recency_rank = 0) AS a
LEFT JOIN (FROM lookback_frame WHERE recency_rank = 1) AS b USING (inspection_id)
LEFT JOIN (FROM lookback_frame WHERE recency_rank = 2) AS c USING (inspection_id)
JOIN (
    SELECT
        inspection_id, arg_min(stars, recency_rank) FILTER (stars > 0) AS latest_stars,
        arg_min(user_id, recency_rank) FILTER (user_id IS NOT NULL) AS latest_user_id
    FROM lookback_frame
    GROUP BY inspection_id
) USING (inspection_id)

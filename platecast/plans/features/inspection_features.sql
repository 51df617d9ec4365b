-- The twelve features, with medians in their gaps.
-- Uses: inspection_gaps, lookback_frame, restaurant_profiles
WITH with_gaps AS (
    SELECT
        inspection_id, gap_days, month, weekday, ln(1 + coalesce(n, 0)) AS log_evidence, mean_stars, mean_age,
        mean_useful, restaurant_stars, ln(1 + review_count) AS log_reviews, ln(1 + checkins) AS log_checkins,
        latitude, longitude
    FROM inspection_gaps
    LEFT JOIN restaurant_profiles USING (restaurant_id)
    LEFT JOIN (
        SELECT
            inspection_id, count(*) AS n, avg(nullif(stars, 0)) AS mean_stars, avg(age_days) AS mean_age,
            avg(useful) AS mean_useful
        FROM lookback_frame
        GROUP BY inspection_id
    ) USING (inspection_id)
    WHERE split = 'train'
)
SELECT *
FROM (SELECT inspection_id, score_lvl_1, score_lvl_2, score_lvl_3 FROM inspections)
JOIN (
    SELECT
        inspection_id,
        coalesce(COLUMNS(* EXCLUDE (inspection_id)), median(COLUMNS(* EXCLUDE (inspection_id))) OVER (), 0)::DOUBLE
    FROM with_gaps
) USING (inspection_id)

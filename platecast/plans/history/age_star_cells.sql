-- Violations by binned evidence age and stars.
-- Uses: training_pairs
SELECT
    if(age_days > lo AND age_days <= lo + (hi - lo - 1) // 50 * 50, (age_days - lo - 1) // 50, -1)::INT AS age_bin,
    stars, count(*) AS n, avg(score_lvl_1) AS mean_1, avg(score_lvl_2) AS mean_2, avg(score_lvl_3) AS mean_3,
    trunc(median(score_lvl_1))::INT AS median_1, trunc(median(score_lvl_2))::INT AS median_2,
    trunc(median(score_lvl_3))::INT AS median_3
FROM (
    SELECT *, min(age_days) OVER () AS lo, max(age_days) OVER () AS hi
    FROM training_pairs WHERE split = 'train' AND age_days IS NOT NULL
)
GROUP BY age_bin, stars

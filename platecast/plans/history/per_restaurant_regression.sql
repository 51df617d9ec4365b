-- Violations on evidence age and stars, by restaurant and level, from the normal equations.
-- Uses: training_pairs
WITH observations AS (
    SELECT
        restaurant_id, age_days::HUGEINT AS a, stars::HUGEINT AS s, unnest([1, 2, 3]) AS level,
        unnest([score_lvl_1, score_lvl_2, score_lvl_3])::HUGEINT AS y
    FROM training_pairs
    WHERE split = 'train' AND age_days IS NOT NULL AND stars > 0
), sums AS (
    SELECT
        restaurant_id, level, count(*) AS n, avg(a) AS mean_a, avg(s) AS mean_s, avg(y) AS mean_y,
        n * sum(a * a) - sum(a) * sum(a) AS aa, n * sum(a * s) - sum(a) * sum(s) AS sa,
        n * sum(s * s) - sum(s) * sum(s) AS ss, n * sum(a * y) - sum(a) * sum(y) AS ay,
        n * sum(s * y) - sum(s) * sum(y) AS sy, n * sum(y * y) - sum(y) * sum(y) AS yy
    FROM observations
    GROUP BY restaurant_id, level
), slopes AS (
    SELECT
        *, (ay * ss - sy * sa) / nullif(aa * ss - sa * sa, 0) AS age_slope,
        (sy * aa - ay * sa) / nullif(aa * ss - sa * sa, 0) AS stars_slope
    FROM sums
)
SELECT
    restaurant_id, level, n, mean_y - age_slope * mean_a - stars_slope * mean_s AS intercept, age_slope, stars_slope,
    (age_slope * ay + stars_slope * sy) / nullif(yy, 0) AS r2
FROM slopes

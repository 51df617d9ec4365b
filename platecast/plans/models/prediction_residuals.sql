-- The four baselines' predictions and how far off they are.
-- Uses: inspection_scores
WITH earlier AS (
    SELECT
        own.inspection_id, level, other.actual,
        rank() OVER (PARTITION BY own.inspection_id, level ORDER BY other.inspection_date DESC) = 1 AS is_latest
    FROM inspection_scores AS own JOIN inspection_scores AS other USING (restaurant_id, level)
    WHERE other.inspection_date < own.inspection_date
), predictions AS (
    SELECT
        inspection_id, level, actual, unnest(['zero', 'mean', 'previous', 'history']) AS predictor,
        unnest([0, mean, coalesce(previous, mean), coalesce(history, mean)]) AS predicted
    FROM (SELECT *, coalesce(avg(actual) FILTER (NOT held_out) OVER (PARTITION BY level), 0) AS mean
        FROM inspection_scores)
    LEFT JOIN (
        SELECT inspection_id, level, avg(actual) FILTER (is_latest) AS previous, avg(actual) AS history
        FROM earlier GROUP BY ALL
    ) USING (inspection_id, level)
)
SELECT
    inspection_id, predictor, level, predicted, round_even(greatest(predicted, 0), 0)::INT AS rounded, actual,
    rounded - actual AS residual
FROM predictions

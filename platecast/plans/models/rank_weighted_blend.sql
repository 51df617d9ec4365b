-- The baselines blended plainly and by rank.
-- Uses: prediction_residuals, holdout_split
WITH members AS (FROM prediction_residuals JOIN holdout_split USING (inspection_id) WHERE bucket < 40),
ranks AS (
    SELECT
        level, predictor, round(coalesce(avg((predicted - actual) ** 2) FILTER (NOT held_out), 0), 10) AS error,
        row_number() OVER (PARTITION BY level ORDER BY error DESC, predictor) AS weight
    FROM members
    GROUP BY level, predictor
), blends AS (
    SELECT
        inspection_id, level, held_out, actual, avg(predicted) AS plain,
            sum(weight * predicted) / sum(weight) AS weighted,
        arg_max(predicted, weight) AS best, max(error) AS worst_error
    FROM members JOIN ranks USING (level, predictor)
    GROUP BY ALL
), judged AS (
    SELECT
        *, round(coalesce(avg((plain - actual) ** 2) FILTER (NOT held_out) OVER by_level, 0), 10) AS plain_error,
        round(coalesce(avg((weighted - actual) ** 2) FILTER (NOT held_out) OVER by_level, 0), 10) AS weighted_error
    FROM blends
    WINDOW by_level AS (PARTITION BY level)
)
SELECT
    inspection_id, level, plain, weighted,
    CASE WHEN weighted_error >= worst_error THEN 'member' WHEN weighted_error < plain_error THEN 'weighted'
        ELSE 'plain' END
        AS choice,
    CASE choice WHEN 'member' THEN best WHEN 'weighted' THEN weighted ELSE plain END AS predicted
FROM judged
WHERE held_out

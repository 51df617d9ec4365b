-- The log loss of forecasting score classes from each restaurant's history.
-- Uses: inspection_scores
SELECT
    coalesce('level_' || level, 'all') AS label_group, count(DISTINCT inspection_id) AS n,
    avg(-ln(least(greatest(share, 1e-15), 1 - 1e-15))) AS log_loss
FROM (
    SELECT own.inspection_id, own.level, coalesce(avg((least(other.actual, 3) = least(own.actual, 3))::INT)
        FILTER (other.actual IS NOT NULL), 0) AS share
    FROM inspection_scores AS own
    LEFT JOIN inspection_scores AS other
        ON other.restaurant_id = own.restaurant_id AND other.level = own.level
            AND other.inspection_date < own.inspection_date
    GROUP BY ALL
)
GROUP BY ROLLUP (level)

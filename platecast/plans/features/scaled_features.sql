-- Each feature under five scalings.
-- Uses: inspection_values
SELECT
    inspection_id, name AS feature,
    if(min(x) OVER own < max(x) OVER own, (x - avg(x) OVER own) / stddev_pop(x) OVER own, 0) AS z_score,
    coalesce((x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0), 0) AS min_max,
    coalesce(x / nullif(max(abs(x)) OVER own, 0), 0) AS max_scaled,
    coalesce(x / nullif(sqrt(sum(x * x) OVER (PARTITION BY inspection_id)), 0), 0) AS unit_row,
    CASE WHEN name IN ('latitude', 'longitude') THEN
        coalesce((dense_rank() OVER (PARTITION BY name ORDER BY x) - 1) / nullif(count(DISTINCT x) OVER own - 1, 0), 0)
    END AS rank_scaled
FROM inspection_values
WHERE NOT is_target
WINDOW own AS (PARTITION BY name)

-- Counts on a 50 by 50 grid for each feature and target.
-- Uses: inspection_values
WITH binned AS (
    SELECT *, if(lo = hi, 0, least(floor(50 * (x - lo) / (hi - lo) + 1e-9), 49))::INT AS bin
    FROM (SELECT *, min(x) OVER own AS lo, max(x) OVER own AS hi
        FROM inspection_values WINDOW own AS (PARTITION BY name))
)
SELECT f.name AS feature, t.name AS target, f.bin AS feature_bin, t.bin AS target_bin, count(*) AS n
FROM binned AS f JOIN binned AS t USING (inspection_id)
WHERE NOT f.is_target AND t.is_target
GROUP BY ALL

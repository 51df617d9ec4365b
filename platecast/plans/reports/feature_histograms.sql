-- A histogram of 100 bins for each variable.
-- Uses: inspection_values
WITH spans AS (
    SELECT name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM inspection_values GROUP BY name
), counts AS (
    SELECT name, least(floor(100 * (x - lo) / (hi - lo) + 1e-9), 99)::INT AS bin, count(*) AS n
    FROM inspection_values JOIN spans USING (name) GROUP BY ALL
)
SELECT
    name AS variable, bin, lo + bin * (hi - lo) / 100 AS bin_low, lo + (bin + 1) * (hi - lo) / 100 AS bin_high,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(100))::INT AS bin FROM spans) LEFT JOIN counts USING (name, bin)

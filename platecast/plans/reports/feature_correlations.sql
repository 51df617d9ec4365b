-- The Pearson correlation of every two variables.
-- Uses: inspection_values
SELECT
    a.name AS variable_a, b.name AS variable_b, count(*) AS n,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM inspection_values AS a JOIN inspection_values AS b USING (inspection_id)
WHERE a.name < b.name AND 'severity' NOT IN (a.name, b.name)
GROUP BY a.name, b.name

-- Mean violations by area and year.
-- Uses: restaurant_profiles
SELECT area, year, area || ' ' || year AS location, count(*) AS n,
    avg(score_lvl_1) AS level_1, avg(score_lvl_2) AS level_2, avg(score_lvl_3) AS level_3
FROM (
    SELECT coalesce(area, alias) AS area, year(inspection_date)::INT AS year, score_lvl_1, score_lvl_2, score_lvl_3
    FROM (FROM inspections
        QUALIFY row_number() OVER (PARTITION BY restaurant_id, inspection_date ORDER BY inspection_id) = 1)
    JOIN (SELECT restaurant_id, unnest(neighborhoods) AS alias FROM restaurant_profiles) USING (restaurant_id)
    LEFT JOIN area_aliases USING (alias)
)
WHERE year <> 2006
GROUP BY area, year

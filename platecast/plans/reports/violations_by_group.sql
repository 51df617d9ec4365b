-- The spread of each score by stars, ambience and category.
-- Uses: inspection_scores, restaurant_profiles, restaurant_attributes
WITH described AS (
    SELECT
        level, actual, coalesce(printf('%.2f', restaurant_stars), '(none)') AS stars,
        coalesce(ambience, '(none)') AS ambience,
            if(len(categories) > 0, list_distinct(categories), ['(none)']) AS categories
    FROM inspection_scores
    LEFT JOIN restaurant_profiles USING (restaurant_id)
    LEFT JOIN restaurant_attributes USING (restaurant_id)
)
SELECT
    factor, label, level, count(*) AS n, count(*) / (SELECT count(*) FROM inspections) AS share, avg(actual) AS mean,
    stddev_samp(actual) AS sd, quantile_cont(actual, 0.25) AS q1, quantile_cont(actual, 0.5) AS median,
    quantile_cont(actual, 0.75) AS q3
FROM (
    SELECT
        level, actual, unnest(['stars', 'ambience', 'stars_ambience']) AS factor,
        unnest([stars, ambience, stars || '/' || ambience]) AS label
    FROM described
    UNION ALL
    SELECT level, actual, 'category', unnest(categories) FROM described
)
GROUP BY factor, label, level

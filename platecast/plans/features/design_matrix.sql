-- Each inspection's non-zero named features.
-- Uses: inspection_values, inspection_gaps, restaurant_profiles, restaurant_attributes
WITH described AS (
    FROM (FROM inspection_gaps WHERE split = 'train')
    LEFT JOIN restaurant_profiles USING (restaurant_id)
    LEFT JOIN restaurant_attributes USING (restaurant_id)
), levels AS (
    SELECT
        inspection_id,
        COLUMNS([
            'restaurant_id', 'year', 'month', 'day', 'weekday', 'quarter', 'city', 'street', 'zipcode', 'ambience',
            'music', 'parking', 'ages_allowed', 'alcohol', 'attire', 'byob_corkage', 'noise_level', 'smoking', 'wi_fi'
        ])::VARCHAR
    FROM described
), amounts AS (
    SELECT
        restaurant_id,
        COLUMNS(* EXCLUDE (
            restaurant_id, ambience, music, parking, ages_allowed, alcohol, attire, byob_corkage, noise_level, smoking,
            wi_fi
        ))::DOUBLE
    FROM restaurant_attributes
)
SELECT inspection_id, feature, sum(amount) AS amount
FROM (
    SELECT inspection_id, name AS feature, x AS amount FROM inspection_values WHERE NOT is_target
    UNION ALL
    SELECT inspection_id, name || '=' || level, 1 FROM levels
        UNPIVOT (level FOR name IN (COLUMNS(* EXCLUDE (inspection_id))))
    UNION ALL
    SELECT inspection_id, name, amount
    FROM (FROM amounts UNPIVOT (amount FOR name IN (COLUMNS(* EXCLUDE (restaurant_id)))))
        JOIN inspections USING (restaurant_id)
    UNION ALL
    SELECT inspection_id, 'category=' || unnest(categories), 1 FROM described
    UNION ALL
    SELECT inspection_id, 'neighborhood=' || unnest(neighborhoods), 1 FROM described
)
WHERE amount <> 0
GROUP BY inspection_id, feature

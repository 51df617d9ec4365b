-- Sorted codes for the labels of each categorical field.
-- Uses: split_inspections, restaurant_profiles, evidence_union
SELECT
    field, label, row_number() OVER (PARTITION BY field ORDER BY label) - 1 AS code,
    bool_or(split = 'train') AS in_train, bool_or(split = 'test') AS in_test
FROM (
    SELECT restaurant_id, 'restaurant_id' AS field, restaurant_id AS label FROM split_inspections
    UNION SELECT restaurant_id, unnest(['name', 'city', 'street', 'zipcode']), unnest([name, city, street, zipcode])
        FROM restaurant_profiles
    UNION SELECT restaurant_id, 'category', unnest(categories) FROM restaurant_profiles
    UNION SELECT restaurant_id, 'neighborhood', unnest(neighborhoods) FROM restaurant_profiles
    UNION SELECT restaurant_id, 'user_id', user_id FROM evidence_union
)
JOIN (SELECT DISTINCT restaurant_id, split FROM split_inspections) USING (restaurant_id)
WHERE label IS NOT NULL
GROUP BY field, label

-- The restaurant that owns each business id.
SELECT business_id, arg_max(restaurant_id, line_no) AS restaurant_id, count(DISTINCT restaurant_id) AS n_restaurants
FROM (
    SELECT unnest([external_id_0, external_id_1, external_id_2, external_id_3]) AS business_id, restaurant_id, line_no
    FROM crosswalk
)
WHERE business_id IS NOT NULL
GROUP BY business_id

-- Category and neighbourhood lists as fixed slots and sorted codes.
-- Uses: restaurant_profiles
SELECT
    restaurant_id,
    list_resize(categories, 7) AS category_slots,
    list_resize(list_sort([list_position(all_categories, c) - 1 FOR c IN categories[:7]]), 7,
        -1)::INT[] AS category_codes,
    list_resize(areas, 3) AS neighborhood_slots,
    list_resize(list_sort([list_position(all_areas, a) - 1 FOR a IN areas[:3]]), 3, -1)::INT[] AS neighborhood_codes
FROM (
    SELECT
        restaurant_id, coalesce(categories, []) AS categories, coalesce(neighborhoods, []) AS areas,
        list_sort(list_distinct(flatten(list(categories) OVER ()))) AS all_categories,
        list_sort(list_distinct(flatten(list(neighborhoods) OVER ()))) AS all_areas
    FROM restaurant_profiles
)

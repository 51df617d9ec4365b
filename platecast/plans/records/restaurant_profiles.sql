-- The listings of each restaurant, merged.
-- Uses: business_owners, restaurant_checkins
SELECT
    merged.*,
    nullif(regexp_extract(full_address, '[A-z][^\n]*'), '') AS street,
    nullif(regexp_extract(full_address, '[0-9]+$'), '') AS zipcode,
    checkins
FROM (
    SELECT
        restaurant_id, count(*) AS n_listings, median(stars) AS restaurant_stars, max(name) AS name,
        max(full_address) AS full_address, max(city) AS city, max(latitude) AS latitude, max(longitude) AS longitude,
        max(review_count) AS review_count, max(open) AS open, max(categories) AS categories,
        max(neighborhoods) AS neighborhoods
    FROM businesses JOIN business_owners USING (business_id)
    GROUP BY restaurant_id
) AS merged
LEFT JOIN restaurant_checkins USING (restaurant_id)

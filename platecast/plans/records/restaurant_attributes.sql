-- The flags and labels of each restaurant.
-- Uses: business_owners
WITH members AS (
    SELECT business_id, entry.key, entry.value,
        unnest(json_keys(if(json_valid(entry.value), entry.value, '{}'))) AS member
    FROM (SELECT business_id, unnest(map_entries(attributes)) AS entry FROM businesses)
), objects AS (
    SELECT business_id, map(list(key), list(members)) AS true_members
    FROM (
        SELECT business_id, key, list(member) AS members
        FROM members WHERE json_extract(value, '/' || member)::VARCHAR = 'true' GROUP BY ALL
    )
    GROUP BY business_id
), listings AS (
    SELECT
        restaurant_id, attributes, try_cast(regexp_extract(attributes['Price Range'], '^-?[0-9]+$') AS INT) AS price,
        true_members['Good For'] AS good_for,
        true_members['Dietary Restrictions'] AS dietary_restrictions,
        true_members['Payment Types'] AS payment_types,
        true_members['Ambience'] AS ambience,
        true_members['Music'] AS music,
        true_members['Parking'] AS parking
    FROM businesses JOIN business_owners USING (business_id) LEFT JOIN objects USING (business_id)
)
SELECT
    restaurant_id,
    count(*) FILTER (attributes['Accepts Credit Cards'] = 'true') > 0 AS accepts_credit_cards,
    count(*) FILTER (attributes['BYOB'] = 'true') > 0 AS byob,
    count(*) FILTER (attributes['By Appointment Only'] = 'true') > 0 AS by_appointment_only,
    count(*) FILTER (attributes['Caters'] = 'true') > 0 AS caters,
    count(*) FILTER (attributes['Coat Check'] = 'true') > 0 AS coat_check,
    count(*) FILTER (attributes['Corkage'] = 'true') > 0 AS corkage,
    count(*) FILTER (attributes['Delivery'] = 'true') > 0 AS delivery,
    count(*) FILTER (attributes['Dogs Allowed'] = 'true') > 0 AS dogs_allowed,
    count(*) FILTER (attributes['Drive-Thru'] = 'true') > 0 AS drive_thru,
    count(*) FILTER (attributes['Good For Dancing'] = 'true') > 0 AS good_for_dancing,
    count(*) FILTER (attributes['Good For Groups'] = 'true') > 0 AS good_for_groups,
    count(*) FILTER ('true' IN (attributes['Good For Kids'], attributes['Good for Kids'])) > 0 AS good_for_kids,
    count(*) FILTER (attributes['Happy Hour'] = 'true') > 0 AS happy_hour,
    count(*) FILTER (attributes['Has TV'] = 'true') > 0 AS has_tv,
    count(*) FILTER (attributes['Open 24 Hours'] = 'true') > 0 AS open_24_hours,
    count(*) FILTER (attributes['Order at Counter'] = 'true') > 0 AS order_at_counter,
    count(*) FILTER (attributes['Outdoor Seating'] = 'true') > 0 AS outdoor_seating,
    count(*) FILTER (attributes['Take-out'] = 'true') > 0 AS take_out,
    count(*) FILTER (attributes['Takes Reservations'] = 'true') > 0 AS takes_reservations,
    count(*) FILTER (attributes['Waiter Service'] = 'true') > 0 AS waiter_service,
    count(*) FILTER (attributes['Wheelchair Accessible'] = 'true') > 0 AS wheelchair_accessible,
    count(*) FILTER ('breakfast' IN good_for) > 0 AS good_for_breakfast,
    count(*) FILTER ('brunch' IN good_for) > 0 AS good_for_brunch,
    count(*) FILTER ('dessert' IN good_for) > 0 AS good_for_dessert,
    count(*) FILTER ('dinner' IN good_for) > 0 AS good_for_dinner,
    count(*) FILTER ('latenight' IN good_for) > 0 AS good_for_latenight,
    count(*) FILTER ('lunch' IN good_for) > 0 AS good_for_lunch,
    count(*) FILTER ('dairy-free' IN dietary_restrictions) > 0 AS dietary_restrictions_dairy_free,
    count(*) FILTER ('gluten-free' IN dietary_restrictions) > 0 AS dietary_restrictions_gluten_free,
    count(*) FILTER ('halal' IN dietary_restrictions) > 0 AS dietary_restrictions_halal,
    count(*) FILTER ('kosher' IN dietary_restrictions) > 0 AS dietary_restrictions_kosher,
    count(*) FILTER ('soy-free' IN dietary_restrictions) > 0 AS dietary_restrictions_soy_free,
    count(*) FILTER ('vegan' IN dietary_restrictions) > 0 AS dietary_restrictions_vegan,
    count(*) FILTER ('vegetarian' IN dietary_restrictions) > 0 AS dietary_restrictions_vegetarian,
    count(*) FILTER ('amex' IN payment_types) > 0 AS payment_types_amex,
    count(*) FILTER ('cash_only' IN payment_types) > 0 AS payment_types_cash_only,
    count(*) FILTER ('discover' IN payment_types) > 0 AS payment_types_discover,
    count(*) FILTER ('mastercard' IN payment_types) > 0 AS payment_types_mastercard,
    count(*) FILTER ('visa' IN payment_types) > 0 AS payment_types_visa,
    max(list_max(list_intersect(
        ambience, ['casual', 'classy', 'divey', 'hipster', 'intimate', 'romantic', 'touristy', 'trendy', 'upscale']
    ))) AS ambience,
    max(list_max(list_intersect(
        music, ['background_music', 'dj', 'jukebox', 'karaoke', 'live', 'video']
    ))) AS music,
    max(list_max(list_intersect(
        parking, ['garage', 'lot', 'street', 'valet', 'validated']
    ))) AS parking,
    max(attributes['Ages Allowed']) AS ages_allowed,
    max(attributes['Alcohol']) AS alcohol,
    max(attributes['Attire']) AS attire,
    max(attributes['BYOB/Corkage']) AS byob_corkage,
    max(attributes['Noise Level']) AS noise_level,
    max(attributes['Smoking']) AS smoking,
    max(attributes['Wi-Fi']) AS wi_fi,
    coalesce(max(price), median(max(price)) OVER ())::DOUBLE AS price_range
FROM listings
GROUP BY restaurant_id

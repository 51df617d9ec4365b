-- The check-in total of each restaurant.
-- Uses: business_owners
SELECT restaurant_id, sum(coalesce(list_sum(map_values(checkin_info)), 0))::BIGINT AS checkins
FROM checkins JOIN business_owners USING (business_id)
WHERE checkin_info IS NOT NULL
GROUP BY restaurant_id

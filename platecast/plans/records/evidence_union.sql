-- The posts about the city's restaurants.
-- Uses: posts, business_owners
SELECT evidence_id, kind, restaurant_id, user_id, evidence_date, stars, text, cool, funny, useful
FROM posts JOIN business_owners USING (business_id)

-- Every inspection with all evidence of its restaurant, blanked where that lies in the future.
-- Uses: split_inspections, inspection_gaps, evidence_union, author_tenure, restaurant_profiles, restaurant_attributes
SELECT
    split, inspection_id, i.inspection_date, i.restaurant_id, score_lvl_1, score_lvl_2, score_lvl_3, gap_days,
    restaurant_stars, zipcode, ambience, seen.evidence_id, seen.evidence_date, seen.user_id, seen.useful,
    if(seen.evidence_id IS NULL, NULL, coalesce(seen.stars, 0)) AS stars, tenure_days,
    (i.inspection_date - seen.evidence_date)::INT AS age_days
FROM split_inspections AS i
JOIN inspection_gaps USING (split, inspection_id)
LEFT JOIN restaurant_profiles AS p ON p.restaurant_id = i.restaurant_id
LEFT JOIN restaurant_attributes AS a ON a.restaurant_id = i.restaurant_id
LEFT JOIN evidence_union AS e ON e.restaurant_id = i.restaurant_id
LEFT JOIN evidence_union AS seen ON seen.evidence_id = if(e.evidence_date > i.inspection_date, NULL, e.evidence_id)
LEFT JOIN author_tenure AS t ON t.evidence_id = seen.evidence_id

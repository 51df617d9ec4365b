-- The reviews written before each inspection's day.
-- Uses: split_inspections, evidence_union
SELECT split, inspection_id, count(evidence_id) AS n_reviews, avg(stars) AS mean_stars
FROM split_inspections AS i
LEFT JOIN evidence_union AS e ON e.restaurant_id = i.restaurant_id AND kind = 'review'
    AND evidence_date < inspection_date
GROUP BY split, inspection_id

-- The look-back features of the template once all evidence has arrived.
-- Uses: evidence_union
SELECT
    inspection_id, count(*) FILTER (kind = 'review') AS n_reviews, count(*) FILTER (kind = 'tip') AS n_tips,
    coalesce(sum(useful), 0)::BIGINT AS useful, avg(stars) AS mean_stars,
    first(evidence_id ORDER BY evidence_date DESC, evidence_id) AS latest_evidence_id,
    min(inspection_date - evidence_date)::INT AS latest_age_days
FROM submission_template AS i
LEFT JOIN evidence_union AS e ON e.restaurant_id = i.restaurant_id AND inspection_date - evidence_date BETWEEN 0 AND 365
GROUP BY inspection_id

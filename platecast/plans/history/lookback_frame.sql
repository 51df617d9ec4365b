-- Each inspection's evidence of the last 365 days, ranked by recency.
-- Uses: evidence_union
SELECT
    inspection_id,
    (row_number() OVER (PARTITION BY inspection_id ORDER BY evidence_date DESC, evidence_id) - 1)::INT AS recency_rank,
    restaurant_id, evidence_id, user_id, (inspection_date - evidence_date)::INT AS age_days,
    coalesce(stars, 0) AS stars, cool, funny, useful
FROM inspections JOIN evidence_union USING (restaurant_id)
WHERE inspection_date - evidence_date BETWEEN 0 AND 365

-- How the polarity of a restaurant's post relates to that of the next.
-- Uses: evidence_union, text_polarity
SELECT
    restaurant_id, count(*) AS n_pairs, avg(abs(second - polarity)) AS mean_change,
    if(least(var_pop(polarity), var_pop(second)) >= 1e-12, corr(polarity, second), NULL) AS correlation
FROM (
    SELECT
        restaurant_id, polarity,
        lead(polarity) OVER (PARTITION BY restaurant_id ORDER BY evidence_date, evidence_id) AS second
    FROM evidence_union JOIN text_polarity USING (evidence_id)
    WHERE evidence_date IS NOT NULL
)
WHERE second IS NOT NULL
GROUP BY restaurant_id

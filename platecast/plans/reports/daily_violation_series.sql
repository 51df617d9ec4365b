-- Inspections and violations on every day.
SELECT
    day, count(inspection_id) AS n_inspections, count(DISTINCT restaurant_id) AS n_restaurants,
    coalesce(sum(score_lvl_1), 0)::BIGINT AS total_1, coalesce(sum(score_lvl_2), 0)::BIGINT AS total_2,
    coalesce(sum(score_lvl_3), 0)::BIGINT AS total_3
FROM (SELECT unnest(generate_series(min(inspection_date), max(inspection_date), INTERVAL 1 DAY))::DATE AS day
    FROM inspections)
LEFT JOIN inspections ON inspection_date = day
GROUP BY day

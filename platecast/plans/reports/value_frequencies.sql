-- How often each score, rating and kind of evidence occurs.
-- Uses: inspection_scores, evidence_union
SELECT variable, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY variable) AS share
FROM (
    SELECT 'score_lvl_' || level AS variable, actual::VARCHAR AS value FROM inspection_scores
    UNION ALL
    SELECT unnest(['kind', 'stars']), unnest([kind, stars::VARCHAR]) FROM evidence_union
)
GROUP BY variable, value

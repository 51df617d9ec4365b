-- The inspections without look-back evidence.
-- Uses: lookback_frame, evidence_union
SELECT
    inspection_id, restaurant_id, inspection_date, score_lvl_1, score_lvl_2, score_lvl_3,
    (SELECT count(*) FROM evidence_union AS e WHERE e.restaurant_id = i.restaurant_id) AS n_evidence,
    restaurant_id NOT IN (SELECT restaurant_id FROM lookback_frame) AS restaurant_lost
FROM inspections AS i
WHERE inspection_id NOT IN (SELECT inspection_id FROM lookback_frame)

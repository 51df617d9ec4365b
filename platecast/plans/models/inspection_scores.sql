-- The scores in long form, with the hold-out bucket.
-- Uses: holdout_split
SELECT
    inspection_id, restaurant_id, inspection_date, bucket, held_out, unnest([1, 2, 3]) AS level,
    unnest([score_lvl_1, score_lvl_2, score_lvl_3]) AS actual
FROM inspections JOIN holdout_split USING (inspection_id)

-- Hold-out buckets and stratified folds.
SELECT inspection_id, bucket, bucket < 25 AS held_out, (turn % 3)::INT AS fold3, (turn % 10)::INT AS fold10
FROM (
    SELECT
        inspection_id, (('0x' || left(md5('42:' || inspection_id), 8))::BIGINT % 100)::INT AS bucket,
        row_number() OVER (PARTITION BY score_lvl_1 ORDER BY md5('42:' || inspection_id), inspection_id) - 1 AS turn
    FROM inspections
)

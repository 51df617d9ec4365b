-- The size and checksum of everything written up to each inspection day.
-- Uses: split_inspections, evidence_union
SELECT * EXCLUDE (document), strlen(document) AS n_bytes, md5(document) AS document_md5
FROM (
    SELECT
        split, i.restaurant_id, inspection_date, inspection_id, score_lvl_1, score_lvl_2, score_lvl_3,
        count(text) AS n_texts, coalesce(string_agg(text, ' ' ORDER BY evidence_date, evidence_id), '') AS document
    FROM (
        FROM split_inspections
        QUALIFY row_number() OVER (PARTITION BY split, restaurant_id, inspection_date ORDER BY inspection_id) = 1
    ) AS i
    LEFT JOIN evidence_union AS e ON e.restaurant_id = i.restaurant_id AND evidence_date <= inspection_date
    GROUP BY ALL
)

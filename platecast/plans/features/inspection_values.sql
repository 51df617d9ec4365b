-- Features, scores and severity in long form.
-- Uses: inspection_features
SELECT inspection_id, name, x, name LIKE 'score%' OR name = 'severity' AS is_target
FROM (SELECT *, score_lvl_1 + 3.0 * score_lvl_2 + 5.0 * score_lvl_3 AS severity FROM inspection_features)
UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (inspection_id))))

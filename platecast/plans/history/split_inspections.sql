-- Labelled inspections and those to predict.
SELECT 'train' AS split, * FROM inspections
UNION ALL BY NAME
SELECT 'test' AS split, * EXCLUDE (line_no) FROM submission_template

-- The baselines' scores on the held-out inspections.
-- Uses: prediction_residuals, holdout_split
WITH tested AS (FROM prediction_residuals JOIN holdout_split USING (inspection_id) WHERE held_out),
by_level AS (
    SELECT
        predictor, level, avg((residual = 0)::INT) AS accuracy, avg((predicted - actual) ** 2) AS mse,
        1 - mse / nullif(var_pop(actual), 0) AS r2
    FROM tested
    GROUP BY predictor, level
), errors AS (
    SELECT predictor, ln(1 + sum(rounded * [1.0, 2, 5][level])) - ln(1 + sum(actual * [1.0, 2, 5][level])) AS error
    FROM tested
    GROUP BY predictor, inspection_id
)
SELECT
    predictor, n, a.accuracy AS accuracy_1, b.accuracy AS accuracy_2, c.accuracy AS accuracy_3,
    a.mse AS mse_1, b.mse AS mse_2, c.mse AS mse_3, a.r2 AS r2_1, b.r2 AS r2_2, c.r2 AS r2_3, wrmsle
FROM (SELECT predictor, count(*) AS n, sqrt(avg(error * error)) AS wrmsle FROM errors GROUP BY predictor)
JOIN (FROM by_level WHERE level = 1) AS a USING (predictor)
JOIN (FROM by_level WHERE level = 2) AS b USING (predictor)
JOIN (FROM by_level WHERE level = 3) AS c USING (predictor)

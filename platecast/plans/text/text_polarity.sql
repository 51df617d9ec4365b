-- Polarity and subjectivity of each text.
-- Uses: text_words
SELECT
    evidence_id, count(value)::INT AS n_hits, coalesce(avg(if(abs(value) > 1, sign(value), value)), 0) AS polarity,
    coalesce(avg(subjectivity), 0) AS subjectivity
FROM (
    SELECT evidence_id, subjectivity,
        polarity * lag(factor, 1, 1) OVER in_text * lag(factor, 2, 1) OVER in_text AS value
    FROM text_words
    WINDOW in_text AS (PARTITION BY evidence_id ORDER BY place)
)
GROUP BY evidence_id

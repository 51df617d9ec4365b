-- Polarity and subjectivity of each sentence.
-- Uses: sentence_words
SELECT
    evidence_id, (row_number() OVER (PARTITION BY evidence_id ORDER BY piece) - 1)::INT AS sentence_no,
    count(*)::INT AS n_words, count(value)::INT AS n_hits,
    coalesce(avg(if(abs(value) > 1, sign(value), value)), 0) AS polarity, coalesce(avg(subjectivity), 0) AS subjectivity
FROM (
    SELECT
        evidence_id, piece, subjectivity,
        polarity * lag(factor, 1, 1) OVER in_piece * lag(factor, 2, 1) OVER in_piece AS value
    FROM sentence_words
    WINDOW in_piece AS (PARTITION BY evidence_id, piece ORDER BY place)
)
GROUP BY evidence_id, piece

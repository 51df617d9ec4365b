-- Valence shares and the compound score of each text.
-- Uses: text_words
WITH words AS (
    SELECT
        evidence_id, word,
        coalesce(valence, 0) * lag(factor, 1, 1) OVER in_text * lag(factor, 2, 1) OVER in_text
            * lag(factor, 3, 1) OVER in_text AS v
    FROM text_words
    WINDOW in_text AS (PARTITION BY evidence_id ORDER BY place)
), sums AS (
    SELECT
        evidence_id, sum(if(v < 0, 1 - v, 0)) AS m, count(word) FILTER (v = 0) AS z, sum(if(v > 0, v + 1, 0)) AS p,
        greatest(m + z + p, 1) AS mass, sum(v) AS s
    FROM words
    GROUP BY evidence_id
)
SELECT evidence_id, m / mass AS neg, z / mass AS neu, p / mass AS pos, s / sqrt(s * s + 15) AS compound FROM sums

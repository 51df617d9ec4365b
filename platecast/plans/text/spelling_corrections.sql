-- The most frequent word one edit away from each unknown word.
-- Uses: text_words
WITH counts AS MATERIALIZED (SELECT word, count(*) AS n FROM text_words WHERE word IS NOT NULL GROUP BY word),
plausible AS MATERIALIZED (
    SELECT a.word, b.word AS correction, a.n, b.n AS correction_n
    FROM counts AS a JOIN counts AS b ON b.n >= 10 * a.n
    WHERE length(a.word) >= 4 AND a.word NOT IN (SELECT word FROM lexicon) AND abs(length(a.word) - length(b.word)) <= 1
        AND (left(a.word, 1) = left(b.word, 1) OR right(a.word, 2) = right(b.word, 2))
)
SELECT word, correction, n, correction_n
FROM (SELECT *, greatest(length(word), length(correction)) AS size, unnest(range(size)) AS edit FROM plausible)
WHERE left(word, edit) = left(correction, edit) AND right(word, size - edit - 1) = right(correction, size - edit - 1)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY correction_n DESC, correction) = 1

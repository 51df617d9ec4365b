-- Every word of every sentence with its lexicon entry.
-- Uses: posts
WITH pieces AS (
    SELECT
        evidence_id, regexp_extract_all(lower(unnest(parts)), '\p{L}+') AS words, generate_subscripts(parts, 1) AS piece
    FROM (SELECT evidence_id, regexp_split_to_array(text, '[.!?][ \t\n\r]') AS parts FROM posts)
)
SELECT
    evidence_id, piece, place, coalesce(lemma, word) AS lemma, polarity,
    if(polarity IS NULL, NULL, subjectivity) AS subjectivity, coalesce(factor, 1) AS factor
FROM (SELECT evidence_id, piece, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces)
LEFT JOIN lexicon USING (word)

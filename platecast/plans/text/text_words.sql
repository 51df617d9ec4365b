-- Every word of every text with its lexicon entry; a text without words has one row of nulls.
-- Uses: posts
SELECT
    evidence_id, place, word, if(is_stop, NULL, coalesce(lemma, word)) AS lemma, coalesce(is_stop, false) AS is_stop,
    polarity, if(polarity IS NULL, NULL, subjectivity) AS subjectivity, valence, coalesce(factor, 1) AS factor
FROM (SELECT evidence_id FROM posts WHERE text IS NOT NULL)
LEFT JOIN (
    SELECT evidence_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT evidence_id, regexp_extract_all(lower(text), '\p{L}+') AS words FROM posts)
) USING (evidence_id)
LEFT JOIN lexicon USING (word)

-- Each text's words after spelling correction, lemmas and stems, without what has then become a stop word.
-- Uses: text_words, spelling_corrections
WITH corrected AS (
    SELECT evidence_id, place, word, coalesce(correction, word) AS corrected
    FROM text_words LEFT JOIN spelling_corrections USING (word)
), stemmed AS (
    SELECT
        corrected.*, coalesce(lemma, corrected.corrected) AS base,
        regexp_replace(base, '^(.{3,}?)(ing|ed|es|ly|s)$', '\1') AS stem
    FROM corrected LEFT JOIN lexicon ON lexicon.word = corrected.corrected
)
SELECT
    evidence_id,
    coalesce(list(stem ORDER BY place) FILTER (stem IS NOT NULL AND is_stop IS NOT TRUE), []) AS tokens,
    count(stem)::INT AS n_words,
    (count(*) FILTER (corrected != stemmed.word))::INT AS n_corrected,
    (count(*) FILTER (base != corrected))::INT AS n_lemmatised,
    (count(*) FILTER (stem != base))::INT AS n_stemmed
FROM stemmed LEFT JOIN lexicon ON lexicon.word = stem
GROUP BY evidence_id

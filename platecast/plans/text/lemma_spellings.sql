-- Every occurrence of a lemma that has a vector, as the word under which that is found.
-- Uses: text_words
SELECT evidence_id, coalesce(exact.word, capital.word) AS word
FROM text_words
LEFT JOIN word_vectors AS exact ON exact.word = lemma
LEFT JOIN word_vectors AS capital ON capital.word = upper(left(lemma, 1)) || substr(lemma, 2)
WHERE coalesce(exact.word, capital.word) IS NOT NULL

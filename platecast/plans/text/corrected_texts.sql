-- Each text's words after spelling correction.
-- Uses: text_words, spelling_corrections
SELECT evidence_id, coalesce(string_agg(coalesce(correction, word), ' ' ORDER BY place), '') AS corrected_text
FROM text_words LEFT JOIN spelling_corrections USING (word)
GROUP BY evidence_id

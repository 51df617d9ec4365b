-- Each text's words other than stop words, with their known or guessed class and the lemma that fits it.
-- Uses: text_words
WITH placed AS (
    SELECT
        evidence_id, place, word, text_words.is_stop, word_class, lexicon.lemma,
        lag(word) OVER (PARTITION BY evidence_id ORDER BY place) AS previous
    FROM text_words LEFT JOIN lexicon USING (word)
), usual AS (
    SELECT previous, word_class AS guess FROM placed WHERE word_class IS NOT NULL
    GROUP BY previous, word_class
    QUALIFY row_number() OVER (PARTITION BY previous ORDER BY count(*) DESC, word_class) = 1
), tagged AS (
    SELECT placed.*, coalesce(word_class, guess, 'noun') AS tag, word IS NOT NULL AND NOT is_stop AS stays
    FROM placed LEFT JOIN usual USING (previous)
), endings(tag, ending) AS (
    VALUES ('noun', 's'), ('noun', 'es'), ('verb', 's'), ('verb', 'es'), ('verb', 'ed'), ('verb', 'ing'),
        ('adjective', 'er'), ('adjective', 'est')
), shortened AS (
    SELECT seen.word, seen.tag, arg_max(lexicon.lemma, length(ending)) AS base
    FROM (SELECT DISTINCT word, tag FROM tagged) AS seen
    JOIN endings ON endings.tag = seen.tag AND suffix(seen.word, ending)
    JOIN lexicon ON word_class = seen.tag AND lexicon.lemma = left(seen.word, length(seen.word) - length(ending))
    GROUP BY ALL
)
SELECT
    evidence_id,
    coalesce(list(coalesce(lemma, base, word) ORDER BY place) FILTER (stays), []) AS lemmas,
    coalesce(list(tag ORDER BY place) FILTER (stays), []) AS tags,
    (count(*) FILTER (stays AND word_class IS NULL))::INT AS n_guessed
FROM tagged LEFT JOIN shortened USING (word, tag)
GROUP BY evidence_id

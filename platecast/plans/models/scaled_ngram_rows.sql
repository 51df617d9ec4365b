-- The rows of the n-gram classifier, with the number of features that vary in training and each text's scaled terms.
-- Uses: inspection_gaps, holdout_split, evidence_union, lemma_texts, text_polarity, text_valence, tfidf_matrix
WITH pairs AS MATERIALIZED (
    SELECT
        inspection_id, evidence_id, held_out,
        [coalesce(stars, 0), inspection_date - evidence_date, gap_days, polarity, subjectivity, neg, neu, pos, compound]
            AS signals
    FROM inspection_gaps
    JOIN holdout_split USING (inspection_id)
    JOIN evidence_union USING (restaurant_id)
    JOIN lemma_texts USING (evidence_id)
    JOIN text_polarity USING (evidence_id)
    JOIN text_valence USING (evidence_id)
    WHERE split = 'train' AND evidence_date <= inspection_date AND n_lemmas > 0
), training AS (
    SELECT *, count(*) OVER () AS n_pairs FROM pairs WHERE NOT held_out
), terms AS MATERIALIZED (
    SELECT term, sqrt(sum(weight * weight) / n_pairs - pow(sum(weight) / n_pairs, 2)) AS deviation
    FROM training JOIN tfidf_matrix USING (evidence_id)
    GROUP BY term, n_pairs
    HAVING count(*) < n_pairs OR min(weight) < max(weight)
), varying_signals AS (
    SELECT place FROM training, range(1, 10) AS places(place)
    GROUP BY place
    HAVING min(signals[place]) < max(signals[place])
), sums AS (
    SELECT evidence_id, sum(weight / deviation) AS term_sum FROM tfidf_matrix JOIN terms USING (term) GROUP BY ALL
)
SELECT
    inspection_id, evidence_id, held_out,
    ((SELECT count(*) FROM terms) + (SELECT count(*) FROM varying_signals))::INT AS n_features,
    coalesce(term_sum, 0) AS term_sum
FROM pairs LEFT JOIN sums USING (evidence_id)

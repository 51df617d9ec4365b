-- Each document's group under a Jaccard similarity of 0.85 on shingles of four words.
WITH RECURSIVE listed AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM listed
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id, two.doc_id AS other, count(*) AS n FROM shingles AS one JOIN shingles AS two USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes AS one USING (doc_id) JOIN sizes AS two ON two.doc_id = other
    WHERE 100 * n >= 85 * (one.n_shingles + two.n_shingles - n)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL

-- The evidence store once all reviews have arrived.
-- Uses: evidence_union
SELECT substr(evidence_id, 3) AS review_id, * EXCLUDE (evidence_id, kind) FROM evidence_union WHERE kind = 'review'

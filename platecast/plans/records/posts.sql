-- Distinct reviews and all tips, whatever business they are about.
SELECT
    * EXCLUDE (date),
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d')
        AND date >= '0001' THEN try_cast(date AS DATE) END AS evidence_date
FROM (
    SELECT DISTINCT
        'r:' || review_id AS evidence_id, 'review' AS kind, business_id, user_id, date, stars, text,
        coalesce(votes.cool, 0) AS cool, coalesce(votes.funny, 0) AS funny, coalesce(votes.useful, 0) AS useful
    FROM reviews
    UNION ALL
    SELECT 't:' || tip_no, 'tip', business_id, user_id, date, NULL, text, 0, 0, coalesce(likes, 0) FROM tips
)

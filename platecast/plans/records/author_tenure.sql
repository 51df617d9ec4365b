-- Days from the author's sign-up, or else first post, to each piece of evidence.
-- Uses: evidence_union
SELECT
    evidence_id, user_id, signup_date,
    (evidence_date - if(signup_date > evidence_date, min(evidence_date) OVER (PARTITION BY user_id), signup_date))::INT
        AS tenure_days,
    coalesce(signup_date > evidence_date, false) AS repaired
FROM evidence_union
LEFT JOIN (
    SELECT user_id, try_cast(left(member_since || '-01', 10) AS DATE) AS signup_date
    FROM reviewers
    WHERE regexp_full_match(member_since, '\d{4}-\d\d(-\d\d)?') AND member_since >= '0001'
) USING (user_id)

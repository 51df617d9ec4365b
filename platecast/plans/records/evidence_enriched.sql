-- Evidence with its calendar parts, author and restaurant.
-- Uses: evidence_union, restaurant_profiles, restaurant_checkins
SELECT
    restaurant_id, evidence_id, user_id, evidence_date,
    year(evidence_date)::INT AS year, month(evidence_date)::INT AS month, day(evidence_date)::INT AS day,
    (isodow(evidence_date) - 1)::INT AS weekday, quarter(evidence_date)::INT AS quarter,
    dayofyear(evidence_date)::INT AS day_of_year,
    author.average_stars AS author_stars, author.review_count AS author_reviews, author.fans AS author_fans,
    (year(evidence_date) - author.elite[-1])::INT AS elite_gap, elite_gap IS NOT NULL AS ever_elite,
    restaurant_stars, city, totals.checkins
FROM evidence_union
LEFT JOIN reviewers AS author USING (user_id)
FULL JOIN restaurant_profiles USING (restaurant_id)
LEFT JOIN restaurant_checkins AS totals USING (restaurant_id)

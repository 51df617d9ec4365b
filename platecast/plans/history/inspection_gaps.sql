-- Days since the previous inspection in the same split, and calendar parts.
-- Uses: split_inspections
SELECT
    split, inspection_id, restaurant_id, inspection_date,
    coalesce(inspection_date - (
        SELECT max(earlier.inspection_date) FROM split_inspections AS earlier
        WHERE earlier.split = own.split AND earlier.restaurant_id = own.restaurant_id
            AND earlier.inspection_date < own.inspection_date
    ), 0)::INT AS gap_days,
    year(inspection_date)::INT AS year, month(inspection_date)::INT AS month, day(inspection_date)::INT AS day,
    (isodow(inspection_date) - 1)::INT AS weekday, quarter(inspection_date)::INT AS quarter,
    dayofyear(inspection_date)::INT AS day_of_year
FROM split_inspections AS own

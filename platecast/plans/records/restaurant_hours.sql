-- The latest valid opening and closing time of each weekday.
-- Uses: business_owners
WITH times AS (
    SELECT business_id, day, side,
        try_cast(split_part(time, ':', 1) AS INT) + try_cast(right(time, 2) AS INT) / 60 AS hour
    FROM (
        SELECT business_id, entry.key AS day, unnest(['open', 'close']) AS side,
            unnest([entry.value.open, entry.value.close]) AS time
        FROM (SELECT business_id, unnest(map_entries(hours)) AS entry FROM businesses)
    )
    WHERE regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
)
SELECT
    restaurant_id,
    max(hour) FILTER (day = 'Monday' AND side = 'open') AS monday_open,
    max(hour) FILTER (day = 'Monday' AND side = 'close') AS monday_close,
    max(hour) FILTER (day = 'Tuesday' AND side = 'open') AS tuesday_open,
    max(hour) FILTER (day = 'Tuesday' AND side = 'close') AS tuesday_close,
    max(hour) FILTER (day = 'Wednesday' AND side = 'open') AS wednesday_open,
    max(hour) FILTER (day = 'Wednesday' AND side = 'close') AS wednesday_close,
    max(hour) FILTER (day = 'Thursday' AND side = 'open') AS thursday_open,
    max(hour) FILTER (day = 'Thursday' AND side = 'close') AS thursday_close,
    max(hour) FILTER (day = 'Friday' AND side = 'open') AS friday_open,
    max(hour) FILTER (day = 'Friday' AND side = 'close') AS friday_close,
    max(hour) FILTER (day = 'Saturday' AND side = 'open') AS saturday_open,
    max(hour) FILTER (day = 'Saturday' AND side = 'close') AS saturday_close,
    max(hour) FILTER (day = 'Sunday' AND side = 'open') AS sunday_open,
    max(hour) FILTER (day = 'Sunday' AND side = 'close') AS sunday_close
FROM businesses JOIN business_owners USING (business_id) LEFT JOIN times USING (business_id)
GROUP BY restaurant_id

-- Ratings over twenty recency positions, filled in four ways.
-- Uses: lookback_frame
WITH grid AS (
    SELECT inspection_id, unnest(range(greatest(count(*), 20))) AS recency_rank FROM lookback_frame
        GROUP BY inspection_id
), cells AS (
    SELECT
        inspection_id, recency_rank AS place, rating,
        count(rating) OVER whole AS n, avg(rating) OVER whole AS mean, median(rating) OVER whole AS middle,
        max(known) OVER (PARTITION BY inspection_id ORDER BY recency_rank) AS earlier,
        min(known) OVER (PARTITION BY inspection_id ORDER BY recency_rank DESC) AS later
    FROM grid
    LEFT JOIN (
        SELECT inspection_id, recency_rank, stars::DOUBLE AS rating, [recency_rank, stars]::DOUBLE[] AS known
        FROM lookback_frame WHERE stars > 0
    ) USING (inspection_id, recency_rank)
    WINDOW whole AS (PARTITION BY inspection_id)
)
SELECT
    inspection_id, n AS n_ratings,
    list(coalesce(rating, 0) ORDER BY place) AS zero_filled,
    list(coalesce(rating, mean) ORDER BY place) FILTER (n > 0) AS mean_filled,
    list(coalesce(rating, middle) ORDER BY place) FILTER (n > 0) AS median_filled,
    list(
        earlier[2] + coalesce((later[2] - earlier[2]) * (place - earlier[1]) / nullif(later[1] - earlier[1], 0), 0)
        ORDER BY place
    ) FILTER (n > 0) AS interpolated
FROM cells
WHERE place < 20
GROUP BY inspection_id, n

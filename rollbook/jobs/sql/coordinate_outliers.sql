WITH entries AS (
    SELECT DISTINCT id, state, municipality, point
    FROM readings
    WHERE id IS NOT NULL AND state IS NOT NULL AND municipality IS NOT NULL AND point IS NOT NULL
),
centres AS (
    SELECT state, municipality, median(point.lat) AS lat, median(point.lon) AS lon
    FROM entries
    GROUP BY ALL
)
SELECT
    id, state, municipality, point.lat AS latitude, point.lon AS longitude,
    2 * 6371000 * asin(sqrt(
        pow(sin(radians(centres.lat - point.lat) / 2), 2)
        + cos(radians(point.lat)) * cos(radians(centres.lat))
        * pow(sin(radians(centres.lon - point.lon) / 2), 2)
    )) AS distance_m
FROM entries JOIN centres USING (state, municipality)
WHERE distance_m > 50000

WITH located AS (
    SELECT * FROM dated
    WHERE point IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, point DESC, state DESC
    ) = 1
)
SELECT
    b.id,
    b.year,
    a.year AS from_year,
    2 * 6371000 * asin(sqrt(
        pow(sin(radians(b.point.lat - a.point.lat) / 2), 2)
        + cos(radians(a.point.lat)) * cos(radians(b.point.lat))
        * pow(sin(radians(b.point.lon - a.point.lon) / 2), 2)
    )) AS distance_m,
    a.state AS from_state,
    b.state AS to_state
FROM located AS b ASOF JOIN located AS a ON a.id = b.id AND b.year > a.year
WHERE distance_m > 250

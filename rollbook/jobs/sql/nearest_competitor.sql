WITH located AS (
    SELECT * FROM dated
    WHERE point IS NOT NULL AND activity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, point DESC, activity DESC
    ) = 1
),
rivals AS (
    SELECT
        a.year,
        a.id,
        b.id AS rival,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(b.point.lat - a.point.lat) / 2), 2)
            + cos(radians(a.point.lat)) * cos(radians(b.point.lat))
            * pow(sin(radians(b.point.lon - a.point.lon) / 2), 2)
        )) AS metres
    FROM located AS a JOIN located AS b USING (year, activity)
    WHERE a.id <> b.id AND metres <= 1000
)
SELECT
    year,
    id,
    count(rival) AS n_competitors,
    first(rival ORDER BY metres::DECIMAL(12, 6), rival) AS nearest_id,
    min(metres) AS nearest_m
FROM located LEFT JOIN rivals USING (year, id)
GROUP BY ALL

WITH RECURSIVE located AS (
    SELECT * FROM dated
    WHERE point IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, point DESC
    ) = 1
),
neighbours AS (
    SELECT a.year, a.id, b.id AS other, count(*) OVER (PARTITION BY a.year, a.id) >= 5 AS is_core
    FROM (SELECT *, floor(point.lat * 100) + unnest([-1, 0, 1]) AS band FROM located) AS a
    JOIN located AS b ON a.year = b.year AND band = floor(b.point.lat * 100)
    WHERE 2 * 6371000 * asin(sqrt(
        pow(sin(radians(b.point.lat - a.point.lat) / 2), 2)
        + cos(radians(a.point.lat)) * cos(radians(b.point.lat))
        * pow(sin(radians(b.point.lon - a.point.lon) / 2), 2)
    )) <= 150
),
reached AS (
    SELECT DISTINCT year, id, id AS core FROM neighbours WHERE is_core
    UNION
    SELECT year, other, core FROM reached JOIN neighbours USING (year, id)
    WHERE is_core AND core <= id
)
SELECT year, id, is_core, min(core) AS district_id
FROM (SELECT DISTINCT year, id, is_core FROM neighbours) LEFT JOIN reached USING (year, id)
GROUP BY ALL

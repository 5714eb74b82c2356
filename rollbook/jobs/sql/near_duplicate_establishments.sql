WITH named AS (
    SELECT
        year, id, point,
        translate(name, 'ÁÉÍÓÚÑ', 'AEIOUN') AS plain,
        list_distinct(list_transform(range(1, length(plain) - 1), lambda i: plain[i:i + 2])) AS grams
    FROM dated
    WHERE point IS NOT NULL AND length(name) >= 3
    QUALIFY row_number() OVER (
        PARTITION BY id, year ORDER BY extraction_ts DESC, point DESC, plain DESC
    ) = 1
),
nearby AS MATERIALIZED (
    SELECT
        a.year, a.id AS id_a, b.id AS id_b, a.grams AS grams_a, b.grams AS grams_b,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(b.point.lat - a.point.lat) / 2), 2)
            + cos(radians(a.point.lat)) * cos(radians(b.point.lat))
            * pow(sin(radians(b.point.lon - a.point.lon) / 2), 2)
        )) AS distance_m
    FROM (SELECT *, floor(point.lat * 100) + unnest([-1, 0, 1]) AS band FROM named) AS a
    JOIN named AS b ON a.year = b.year AND band = floor(b.point.lat * 100) AND a.id < b.id
    WHERE distance_m <= 100
)
SELECT
    year,
    id_a,
    id_b,
    len(list_intersect(grams_a, grams_b)) / len(list_distinct(grams_a || grams_b)) AS similarity,
    distance_m
FROM nearby
WHERE similarity >= 0.6

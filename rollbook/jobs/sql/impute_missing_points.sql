WITH listed AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, state DESC, municipality DESC, locality DESC, ageb DESC, block
            DESC, point DESC
    ) = 1
),
memberships AS (
    SELECT year, id, point, depth, codes[1:depth] AS area
    FROM (
        SELECT
            *,
            [state::VARCHAR, municipality::VARCHAR, locality::VARCHAR, ageb, block::VARCHAR]
                AS codes,
            unnest([2, 3, 4, 5]) AS depth
        FROM listed
    )
),
areas AS (
    SELECT
        year, area, depth,
        count(*) AS n, median(point.lat) AS latitude, median(point.lon) AS longitude
    FROM memberships
    WHERE point IS NOT NULL AND list_count(area) = depth
    GROUP BY ALL
)
SELECT
    year,
    id,
    ['municipality', 'locality', 'tract', 'block'][areas.depth - 1] AS area_level,
    coalesce(n, 0) AS n_donors,
    latitude,
    longitude
FROM memberships LEFT JOIN areas USING (year, area)
WHERE point IS NULL
QUALIFY row_number() OVER (PARTITION BY year, id ORDER BY areas.depth DESC) = 1

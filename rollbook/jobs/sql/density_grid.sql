WITH located AS (
    SELECT * FROM dated
    WHERE point IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, point DESC, sector DESC
    ) = 1
),
sectors AS (
    SELECT
        year,
        floor(latitud::DECIMAL(30, 24) * 100)::INTEGER AS cell_y,
        floor(longitud::DECIMAL(30, 24) * 100)::INTEGER AS cell_x,
        sector,
        count(*) AS n
    FROM located
    GROUP BY ALL
),
cells AS (
    SELECT
        year, cell_y, cell_x,
        sum(n)::BIGINT AS n_ids,
        first(sector ORDER BY n DESC, sector) FILTER (sector IS NOT NULL) AS top_sector
    FROM sectors
    GROUP BY ALL
)
SELECT a.year, a.cell_y, a.cell_x, a.n_ids, sum(b.n_ids)::BIGINT AS n_around, a.top_sector
FROM cells AS a
JOIN cells AS b ON a.year = b.year AND abs(a.cell_y - b.cell_y) < 2 AND abs(a.cell_x - b.cell_x) < 2
GROUP BY ALL

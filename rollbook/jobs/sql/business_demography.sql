WITH listed AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, federation DESC, sector DESC
    ) = 1
),
events AS (
    SELECT year, federation, sector, 'active' AS event FROM listed
    UNION ALL
    SELECT year, federation, sector, 'entry'
    FROM listed AS b ANTI JOIN listed AS a ON a.id = b.id AND a.year = b.year - 1
    UNION ALL
    SELECT year + 1, federation, sector, 'exit'
    FROM listed AS a ANTI JOIN listed AS b ON a.id = b.id AND a.year = b.year - 1
)
SELECT
    year,
    federation,
    sector,
    count(*) FILTER (event = 'active') AS n_active,
    count(*) FILTER (event = 'entry') AS n_entries,
    count(*) FILTER (event = 'exit') AS n_exits,
    n_entries / nullif(n_active, 0) AS entry_rate
FROM events
WHERE year IN (SELECT year FROM years INTERSECT SELECT year + 1 FROM years)
GROUP BY year, federation, sector

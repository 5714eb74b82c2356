WITH sized AS (
    SELECT * FROM dated
    WHERE size IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, size DESC
    ) = 1
)
SELECT
    b.year,
    a.size AS from_size,
    b.size AS to_size,
    count(*) AS n_ids,
    count(*) / sum(count(*)) OVER (PARTITION BY b.year, a.size) AS share
FROM sized AS a JOIN sized AS b ON a.id = b.id AND a.year = b.year - 1
GROUP BY b.year, a.size, b.size

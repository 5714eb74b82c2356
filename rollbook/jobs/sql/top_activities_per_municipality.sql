WITH listed AS (
    SELECT * FROM dated
    WHERE state IS NOT NULL AND municipality IS NOT NULL AND activity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, state DESC, municipality DESC, activity DESC
    ) = 1
)
SELECT
    year,
    state,
    municipality,
    row_number() OVER (place ORDER BY n_ids DESC, activity)::INTEGER AS activity_rank,
    activity,
    n_ids,
    (n_ids / sum(n_ids) OVER place)
        / (sum(n_ids) OVER (PARTITION BY year, activity) / sum(n_ids) OVER (PARTITION BY year))
        AS location_quotient
FROM (SELECT year, state, municipality, activity, count(*) AS n_ids FROM listed GROUP BY ALL)
WINDOW place AS (PARTITION BY year, state, municipality)
QUALIFY activity_rank <= 5

WITH listed AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, state DESC, municipality DESC, sector DESC, size DESC
    ) = 1
)
SELECT
    year,
    CASE grouping(state, municipality)
        WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' ELSE 'country'
    END AS place_level,
    grouping(sector) = 1 AS all_sectors,
    state,
    municipality,
    sector,
    count(*) AS n_ids,
    coalesce(sum(size), 0)::BIGINT AS min_staff
FROM listed
GROUP BY year, ROLLUP (state, municipality), ROLLUP (sector)

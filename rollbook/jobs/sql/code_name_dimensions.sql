WITH votes AS (
    SELECT
        dimension,
        code,
        nullif(upper(trim(regexp_replace(spelling, '[\t-\r\x{85}\pZ]+', ' ', 'g'))), '') AS voted,
        count(*) AS n
    FROM (
        SELECT 'state' AS dimension, state::VARCHAR AS code, entidad AS spelling FROM readings
        UNION ALL SELECT 'municipality', state || '-' || municipality, municipio FROM readings
        UNION ALL SELECT 'activity', activity, nombre_act FROM readings
    )
    WHERE code IS NOT NULL AND voted IS NOT NULL
    GROUP BY ALL
)
SELECT
    dimension,
    code,
    first(voted ORDER BY n DESC, voted) AS name,
    sum(n)::BIGINT AS n_votes,
    count(*) AS n_names,
    max(n) / sum(n) AS agreement
FROM votes
GROUP BY ALL

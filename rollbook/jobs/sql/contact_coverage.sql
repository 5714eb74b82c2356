WITH listed AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY id, year
        ORDER BY extraction_ts DESC, sector DESC, size DESC, telefono DESC, correoelec DESC, www
            DESC
    ) = 1
),
channels AS (
    SELECT
        *,
        phone IS NOT NULL AS has_phone,
        trim(regexp_replace(correoelec, '[\t-\r\x{85}\pZ]', ' ', 'g'))
            SIMILAR TO '[^@ ]+@[^@ ]*\.[^@ ]*' AS has_mail,
        contains(www, '.') AS has_site
    FROM listed
)
SELECT
    year,
    sector,
    size,
    count(*) AS n_ids,
    count(*) FILTER (has_phone) AS n_phone,
    count(*) FILTER (has_mail) AS n_mail,
    count(*) FILTER (has_site) AS n_site,
    count(*) FILTER (has_phone OR has_mail OR has_site) / count(*) AS reachable_share
FROM channels
GROUP BY ALL

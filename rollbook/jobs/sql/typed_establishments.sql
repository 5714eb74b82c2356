WITH checked AS (
    SELECT
        *,
        CASE WHEN id SIMILAR TO '[0-9]{1,18}' THEN id::BIGINT END AS number,
        nullif(upper(trim(regexp_replace(entidad, '[\t-\r\x{85}\pZ]+', ' ', 'g'))), '') AS state_name
    FROM readings
)
SELECT
    source_file, number AS id, name, year, activity, state, municipality, size,
    point.lat AS latitude,
    point.lon AS longitude,
    CASE
        WHEN fecha_alta SIMILAR TO '\d{4}-(0[1-9]|1[0-2])' AND fecha_alta >= '1900'
        THEN (fecha_alta || '-01')::DATE
    END AS registered,
    load_time AS loaded_at,
    concat_ws(
        ',',
        if(number IS NULL, 'id', NULL),
        if(name IS NULL, 'name', NULL),
        if(activity IS NULL, 'activity', NULL),
        if(state IS NULL, 'state', NULL),
        if(state_name IS NULL, 'state_name', NULL)
    ) AS problems
FROM checked

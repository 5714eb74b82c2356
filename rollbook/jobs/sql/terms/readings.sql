-- Every stored row with the typed readings of its text columns.
SELECT
    *,
    CASE WHEN snapshot_period SIMILAR TO '[0-9]{4}' THEN snapshot_period::INTEGER END AS year,
    nullif(upper(trim(regexp_replace(nom_estab, '[\t-\r\x{85}\pZ]+', ' ', 'g'))), '') AS name,
    TRY_CAST(regexp_extract(cve_ent, '^([0-9]{1,4})(\.0)?$', 1) AS INTEGER) AS state,
    TRY_CAST(regexp_extract(cve_mun, '^([0-9]{1,4})(\.0)?$', 1) AS INTEGER) AS municipality,
    TRY_CAST(regexp_extract(cve_loc, '^([0-9]{1,4})(\.0)?$', 1) AS INTEGER) AS locality,
    TRY_CAST(regexp_extract(manzana, '^([0-9]{1,4})(\.0)?$', 1) AS INTEGER) AS block,
    CASE WHEN codigo_act SIMILAR TO '[0-9]{6}' THEN codigo_act END AS activity,
    left(activity, 2) AS sector,
    TRY_CAST(regexp_extract(per_ocu, '^([0-9]{1,9})([^0-9]|$)', 1) AS INTEGER) AS size,
    CASE
        WHEN latitud SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND longitud SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
            AND TRY_CAST(latitud AS DOUBLE) BETWEEN 14 AND 33
            AND TRY_CAST(longitud AS DOUBLE) BETWEEN -119 AND -86
        THEN {'lat': TRY_CAST(latitud AS DOUBLE), 'lon': TRY_CAST(longitud AS DOUBLE)}
    END AS point,
    CASE
        WHEN extraction_ts SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?\+00:00'
        THEN TRY_CAST(extraction_ts AS TIMESTAMPTZ)
    END AS load_time,
    ltrim(regexp_replace(regexp_replace(telefono, '\.0$', ''), '[^0-9]', '', 'g'), '0') AS digits,
    CASE WHEN length(digits) IN (9, 10) THEN digits END AS phone
FROM establishments

WITH extras AS (
    SELECT raw_extra_json, map(list(key), list(text)) AS found
    FROM overflow_entries
    WHERE type = 'VARCHAR' AND text <> ''
    GROUP BY ALL
)
SELECT
    id,
    source_file,
    extraction_ts,
    coalesce(e.raz_social, found['raz_n_social']) AS raz_social,
    coalesce(e.cod_postal, found['c_digo_postal']) AS cod_postal,
    coalesce(e.telefono, found['tel_fono']) AS telefono,
    coalesce(e.correoelec, found['correo_electr_nico']) AS correoelec,
    coalesce(e.entidad, found['nombre_entidad']) AS entidad,
    found['horario'] AS horario,
    (found['horario'] IS NOT NULL)::INTEGER
        + (e.raz_social IS NULL AND found['raz_n_social'] IS NOT NULL)::INTEGER
        + (e.cod_postal IS NULL AND found['c_digo_postal'] IS NOT NULL)::INTEGER
        + (e.telefono IS NULL AND found['tel_fono'] IS NOT NULL)::INTEGER
        + (e.correoelec IS NULL AND found['correo_electr_nico'] IS NOT NULL)::INTEGER
        + (e.entidad IS NULL AND found['nombre_entidad'] IS NOT NULL)::INTEGER
        AS n_filled,
    'v2' AS schema_version
FROM establishments AS e LEFT JOIN extras USING (raw_extra_json)

-- The staged records in canonical form.
WITH known AS (
    SELECT * FROM (SELECT file_id, row_no, resolved_name, value FROM staged_cells)
    PIVOT (max(value) FOR resolved_name IN (
        'id', 'nom_estab', 'raz_social', 'codigo_act', 'nombre_act', 'per_ocu', 'tipo_vial',
        'nom_vial', 'tipo_v_e_1', 'nom_v_e_1', 'tipo_v_e_2', 'nom_v_e_2', 'tipo_v_e_3', 'nom_v_e_3',
        'numero_ext', 'letra_ext', 'edificio', 'edificio_e', 'numero_int', 'letra_int',
        'tipo_asent', 'nomb_asent', 'tipocencom', 'nom_cencom', 'num_local', 'cod_postal',
        'cve_ent', 'entidad', 'cve_mun', 'municipio', 'cve_loc', 'localidad', 'ageb', 'manzana',
        'telefono', 'correoelec', 'www', 'tipounieco', 'latitud', 'longitud', 'fecha_alta', 'clee',
        'raw_extra_json'
    ))
),
extras AS (
    SELECT
        file_id,
        row_no,
        '{' || string_agg(
            to_json(resolved_name) || ':' || to_json(coalesce(value, '')), ',' ORDER BY col_pos
        ) || '}' AS packed
    FROM staged_cells
    WHERE NOT is_known
    GROUP BY ALL
)
SELECT
    known.* EXCLUDE (raw_extra_json),
    snapshot_period,
    source_file,
    federation,
    'v1' AS schema_version,
    '2026-01-01T00:00:00+00:00' AS extraction_ts,
    coalesce(packed, raw_extra_json) AS raw_extra_json
FROM known JOIN raw_files USING (file_id) LEFT JOIN extras USING (file_id, row_no)

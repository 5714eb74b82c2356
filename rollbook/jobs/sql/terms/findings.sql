-- The unknown and the missing columns of each staged file.
SELECT file_id, 'unknown' AS kind, resolved_name AS column_name FROM headers WHERE NOT is_known
UNION ALL (
    SELECT file_id, 'missing', unnest(['id', 'nom_estab', 'codigo_act', 'cve_ent', 'entidad'])
    FROM raw_files
    EXCEPT SELECT file_id, 'missing', resolved_name FROM headers
)

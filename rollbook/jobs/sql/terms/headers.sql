-- Each header cell of each staged file, with its resolved name.
WITH cells AS (
    SELECT
        file_id,
        generate_subscripts(header_cells, 1)::INTEGER - 1 AS col_pos,
        unnest(header_cells) AS raw_name
    FROM raw_files
),
snaked AS (
    SELECT
        *,
        lower(trim(regexp_replace(coalesce(raw_name, ''), '[^a-zA-Z0-9]+', '_', 'g'), '_'))
            AS snake_name
    FROM cells
),
numbered AS (
    SELECT
        snaked.*,
        coalesce(canonical_name, snake_name) AS base,
        row_number() OVER (PARTITION BY file_id, base ORDER BY col_pos) AS use_no,
        if(use_no = 1, base, base || '__' || use_no) AS resolved_name
    FROM snaked LEFT JOIN column_aliases ON snake_name = alias_name
)
SELECT
    * EXCLUDE (base, use_no),
    resolved_name IN (SELECT column_name FROM source_columns) OR resolved_name IN (
        'snapshot_period', 'source_file', 'federation', 'schema_version', 'extraction_ts',
        'raw_extra_json'
    ) AS is_known
FROM numbered

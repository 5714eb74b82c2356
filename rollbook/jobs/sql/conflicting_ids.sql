WITH repeats AS (
    SELECT source_file, extraction_ts, id, sum(copies)::BIGINT AS n_rows, count(*) AS n_variants
    FROM (
        SELECT
            * EXCLUDE (snapshot_period, federation, schema_version, raw_extra_json),
            count(*) AS copies
        FROM establishments
        WHERE id IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
    HAVING sum(copies) > 1
),
varying AS (
    SELECT source_file, extraction_ts, row_key AS id, column_name, column_no
    FROM source_values JOIN source_columns USING (column_name)
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
)
SELECT repeats.*, coalesce(string_agg(column_name, ',' ORDER BY column_no), '') AS differing
FROM repeats LEFT JOIN varying USING (source_file, extraction_ts, id)
GROUP BY ALL

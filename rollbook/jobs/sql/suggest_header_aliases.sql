WITH candidates AS (
    SELECT alias_name AS nearest, canonical_name AS meaning FROM column_aliases
    UNION ALL
    SELECT column_name, column_name FROM source_columns
    WHERE column_name NOT IN (SELECT alias_name FROM column_aliases)
),
unknown AS (
    SELECT resolved_name AS unknown_name, count(*) AS n_files
    FROM headers
    WHERE NOT is_known
    GROUP BY ALL
)
SELECT
    unknown_name,
    n_files,
    nearest,
    edit_distance,
    if(3 * edit_distance > greatest(length(unknown_name), length(nearest)), NULL, meaning)
        AS suggestion
FROM unknown, LATERAL (
    SELECT *, levenshtein(unknown_name, nearest)::INTEGER AS edit_distance
    FROM candidates
    ORDER BY edit_distance, nearest
    LIMIT 1
)

-- The table name of every stored or staged period.
SELECT
    snapshot_period,
    'padron_' || coalesce(
        nullif(trim(regexp_replace(lower(snapshot_period), '[^a-z0-9_]+', '_', 'g'), '_'), ''),
        'unknown'
    ) AS table_name
FROM (SELECT snapshot_period FROM establishments UNION SELECT snapshot_period FROM raw_files)

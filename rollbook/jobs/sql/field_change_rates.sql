WITH records AS (
    SELECT
        row_key AS id,
        TRY_CAST(snapshot_period AS INTEGER) AS year,
        list(value ORDER BY column_no) AS cells
    FROM source_values JOIN source_columns USING (column_name)
    WHERE row_key IS NOT NULL AND snapshot_period SIMILAR TO '[0-9]{4}'
    GROUP BY row_id, row_key, snapshot_period, extraction_ts
    QUALIFY row_number() OVER (
        PARTITION BY row_key, snapshot_period
        ORDER BY extraction_ts DESC, list(coalesce('+' || value, '') ORDER BY column_no) DESC
    ) = 1
),
pairs AS (
    SELECT
        b.year,
        generate_subscripts(b.cells, 1) AS column_no,
        unnest(a.cells) AS earlier,
        unnest(b.cells) AS later
    FROM records AS a JOIN records AS b ON a.id = b.id AND a.year = b.year - 1
)
SELECT
    year,
    column_name,
    count(*) AS n_pairs,
    count(*) FILTER (earlier <> later) AS n_changed,
    count(later) FILTER (earlier IS NULL) AS n_gained,
    count(earlier) FILTER (later IS NULL) AS n_lost,
    count(*) FILTER (earlier IS DISTINCT FROM later) / count(*) AS change_rate
FROM pairs JOIN source_columns USING (column_no)
WHERE column_name <> 'id'
GROUP BY ALL

SELECT
    snapshot_period,
    column_name,
    count(*) AS n_rows,
    count(*) - count(value) AS n_null,
    count(*) FILTER (value SIMILAR TO '[\t-\r\x{85}\pZ]*') AS n_blank,
    count(DISTINCT value) AS n_distinct,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY uses DESC, value) AS top_value,
    max(uses) AS top_count
FROM (
    SELECT *, count(value) OVER (PARTITION BY snapshot_period, column_name, value) AS uses
    FROM source_values
)
GROUP BY ALL

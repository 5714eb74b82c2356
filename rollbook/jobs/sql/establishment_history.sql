WITH marked AS (
    SELECT
        *,
        (name, activity, size) IS DISTINCT FROM
            lag((name, activity, size)) OVER (PARTITION BY id ORDER BY year) AS is_new
    FROM tracked
),
versions AS (
    SELECT id, version_no, name, activity, size, min(year) AS valid_from, max(year) AS last_seen
    FROM (
        SELECT *, sum(is_new::INTEGER) OVER (PARTITION BY id ORDER BY year)::INTEGER AS version_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to FROM versions

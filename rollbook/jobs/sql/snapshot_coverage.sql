WITH grid AS (
    SELECT federation, year, count(DISTINCT id) AS n_ids
    FROM (SELECT DISTINCT federation, unnest((SELECT list(year) FROM years)) AS year FROM dated)
    LEFT JOIN dated USING (federation, year)
    GROUP BY ALL
)
SELECT
    b.*,
    a.n_ids AS previous_ids,
    CASE
        WHEN b.n_ids = 0 THEN 'missing'
        WHEN a.n_ids > 0 AND 5 * abs(b.n_ids - a.n_ids) > a.n_ids THEN 'swing'
        ELSE 'ok'
    END AS status
FROM grid AS b LEFT JOIN grid AS a ON a.federation = b.federation AND a.year = b.year - 1

SELECT
    year,
    id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    a.name AS old_name, b.name AS new_name,
    a.activity AS old_activity, b.activity AS new_activity,
    a.size AS old_size, b.size AS new_size
FROM (SELECT * REPLACE (year + 1 AS year) FROM tracked) AS a
FULL JOIN tracked AS b USING (id, year)
WHERE year IN (SELECT year FROM years INTERSECT SELECT year + 1 FROM years)
    AND (a.id, a.name, a.activity, a.size) IS DISTINCT FROM (b.id, b.name, b.activity, b.size)

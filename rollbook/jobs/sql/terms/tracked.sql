-- The name, activity and size of each business in each year.
SELECT id, year, name, activity, size FROM dated
QUALIFY row_number() OVER (
    PARTITION BY id, year
    ORDER BY extraction_ts DESC, name DESC, activity DESC, size DESC
) = 1

WITH candidates AS (
    SELECT column_name, value AS garbled, count(*) AS n_rows
    FROM source_values
    WHERE value SIMILAR TO '[\x00-\xFF]*' AND value NOT SIMILAR TO '[\x00-\x7F]*'
    GROUP BY ALL
)
SELECT
    column_name,
    garbled,
    TRY(decode(unhex(array_to_string(
        list_transform(range(length(garbled)), lambda i: printf('%02x', ord(garbled[i + 1]))), ''
    )))) AS repaired,
    n_rows
FROM candidates
WHERE repaired IS NOT NULL

-- The last value of each top-level key, for each overflow text that is one JSON object.
SELECT raw_extra_json, entry.key, entry.type, entry.value ->> '$' AS text
FROM (
    SELECT DISTINCT
        raw_extra_json,
        if(json_valid(raw_extra_json), raw_extra_json, 'null') AS document
    FROM establishments
), json_each(document) AS entry
WHERE json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY raw_extra_json, entry.key ORDER BY entry.id DESC) = 1

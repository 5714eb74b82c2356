SELECT
    file_id,
    row_no,
    to_json(list_transform(cells, lambda cell: if(list_contains(tokens, cell), NULL, cell)))::VARCHAR
        AS cells
FROM (SELECT *, (SELECT list(token) FROM null_tokens) AS tokens FROM raw_rows)

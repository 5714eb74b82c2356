-- The cell of each staged record at each header position, before and after null tokens go.
SELECT
    file_id,
    row_no,
    col_pos,
    resolved_name,
    is_known,
    cells[col_pos + 1] AS cell,
    if(token IS NULL, cell, NULL) AS value
FROM raw_rows
JOIN raw_files USING (file_id)
LEFT JOIN headers USING (file_id)
LEFT JOIN null_tokens ON cells[col_pos + 1] = token

SELECT file_id, source_file, column_name
FROM findings JOIN raw_files USING (file_id)
WHERE kind = 'missing'

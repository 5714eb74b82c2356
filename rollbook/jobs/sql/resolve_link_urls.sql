SELECT
    visit_id,
    pos,
    url,
    coalesce(nullif(regexp_extract(path, '([^/]+)/*$', 1), ''), 'padron_download_csv.zip')
        AS file_name
FROM harvested

SELECT
    visit_id,
    pos,
    coalesce(h.federation, nullif(link_text, ''), 'unknown') AS federation,
    CASE WHEN h.federation IS NOT NULL THEN 'url' WHEN link_text <> '' THEN 'text' ELSE 'none' END
        AS taken_from
FROM harvested AS h

WITH visits AS (
    SELECT
        page_url,
        seen_at,
        visit_id,
        coalesce(list(DISTINCT url) FILTER (is_archive), []) AS links
    FROM (SELECT DISTINCT page_url, seen_at, visit_id FROM page_anchors)
    LEFT JOIN harvested USING (page_url, seen_at, visit_id)
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        coalesce(lag(links) OVER page, []) AS previous,
        lag(seen_at) OVER page AS previous_seen_at
    FROM visits
    WINDOW page AS (PARTITION BY page_url ORDER BY seen_at, visit_id)
)
SELECT
    page_url,
    seen_at,
    visit_id,
    url,
    if(list_contains(links, url), 'added', 'removed') AS change,
    previous_seen_at
FROM (SELECT *, unnest(links || previous) AS url FROM compared)
WHERE list_contains(links, url) <> list_contains(previous, url)

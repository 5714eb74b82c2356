-- Each harvested anchor that has an href, once, with its absolute URL.
WITH joined AS (
    SELECT DISTINCT
        *,
        regexp_extract(page_url, '^[^:]+://[^/?#]*') AS origin,
        CASE
            WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN href
            WHEN href LIKE '//%' THEN split_part(page_url, '//', 1) || href
            WHEN href LIKE '/%' THEN origin || href
            WHEN href LIKE '?%' THEN regexp_extract(page_url, '^[^?#]*') || href
            WHEN href LIKE '#%' THEN split_part(page_url, '#', 1) || href
            ELSE origin || regexp_extract(page_url[length(origin) + 1:], '^([^?#]*)/', 1)
                || '/' || href
        END AS merged
    FROM page_anchors
    WHERE href <> ''
),
resolved AS (
    SELECT
        *,
        regexp_extract(merged, '(?s)^([^:]+:(?://[^/?#]*)?)([^?#]*)(.*)', ['head', 'path', 'tail'])
            AS parts,
        CASE WHEN regexp_matches(merged, '(?i)^https?:') THEN list_reduce(
            string_split(regexp_replace(parts['path'], '(/\.\.?)$', '\1/'), '/'),
            lambda kept, segment: CASE segment
                WHEN '.' THEN kept
                WHEN '..' THEN regexp_replace(kept, '/[^/]*$', '')
                ELSE kept || '/' || segment
            END
        ) ELSE parts['path'] END AS path
    FROM joined
)
SELECT
    visit_id,
    pos,
    page_url,
    seen_at,
    regexp_replace(link_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS link_text,
    path,
    parts.head || path || parts.tail AS url,
    regexp_matches(
        path,
        '(?i)/contenidos/masiva/padron/\d{4}/padron_\d\d(-\d\d)?_(\d{8}|\d{4}(_\d\d)?)_csv\.zip$'
    ) AS is_archive,
    regexp_extract(url, '(?i)padron_(\d\d?(-\d\d?)?)_', 1) AS token,
    CASE length(token) WHEN 0 THEN NULL WHEN 1 THEN '0' || token ELSE token END AS federation
FROM resolved

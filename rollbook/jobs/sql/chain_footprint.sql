WITH companies AS (
    SELECT
        year,
        nullif(upper(trim(regexp_replace(bare, '[\t-\r\x{85}\pZ]+', ' ', 'g'))), '') AS company,
        count(DISTINCT id) AS n_outlets,
        count(DISTINCT state) AS n_states,
        count(DISTINCT state || '-' || municipality) AS n_municipalities
    FROM (SELECT *, regexp_replace(raz_social, '[.,]', '', 'g') AS bare FROM dated)
    WHERE company IS NOT NULL
    GROUP BY ALL
)
SELECT b.*, coalesce(a.n_outlets, 0) AS previous_outlets
FROM companies AS b LEFT JOIN companies AS a ON a.company = b.company AND a.year = b.year - 1
WHERE b.n_outlets >= 2

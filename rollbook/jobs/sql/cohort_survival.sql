WITH lives AS (
    SELECT
        min(year) AS cohort,
        first(sector ORDER BY year, sector NULLS LAST) AS sector,
        max(year) AS last_year
    FROM dated
    GROUP BY id
)
SELECT
    cohort,
    sector,
    year,
    count(*) AS cohort_size,
    count(*) FILTER (last_year >= year) AS n_surviving,
    n_surviving / cohort_size AS survival
FROM lives JOIN years ON year >= cohort
GROUP BY cohort, sector, year

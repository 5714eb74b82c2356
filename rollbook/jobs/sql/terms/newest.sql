-- Each business's record of its latest year and load.
SELECT
    id, year, min(year) OVER (PARTITION BY id) AS first_year,
    federation, nom_estab, codigo_act, per_ocu
FROM dated
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY year DESC, extraction_ts DESC, federation DESC, nom_estab DESC, codigo_act DESC,
        per_ocu DESC
) = 1

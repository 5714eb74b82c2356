WITH repaired AS (
    SELECT
        e AS original,
        if(
            cve_ent SIMILAR TO '[0-9]{1,2}(\.0)?',
            lpad(replace(cve_ent, '.0', ''), 2, '0'),
            cve_ent
        ) AS cve_ent,
        if(
            cve_mun SIMILAR TO '[0-9]{1,3}(\.0)?',
            lpad(replace(cve_mun, '.0', ''), 3, '0'),
            cve_mun
        ) AS cve_mun,
        if(
            cve_loc SIMILAR TO '[0-9]{1,4}(\.0)?',
            lpad(replace(cve_loc, '.0', ''), 4, '0'),
            cve_loc
        ) AS cve_loc,
        if(
            manzana SIMILAR TO '[0-9]{1,3}(\.0)?',
            lpad(replace(manzana, '.0', ''), 3, '0'),
            manzana
        ) AS manzana,
        if(
            cod_postal SIMILAR TO '[0-9]{1,5}(\.0)?',
            lpad(replace(cod_postal, '.0', ''), 5, '0'),
            cod_postal
        ) AS cod_postal,
        if(
            telefono SIMILAR TO '[0-9]{1,10}(\.0)?',
            lpad(replace(telefono, '.0', ''), 10, '0'),
            telefono
        ) AS telefono
    FROM establishments AS e
)
SELECT
    original.id,
    original.source_file,
    * EXCLUDE (original),
    (cve_ent IS DISTINCT FROM original.cve_ent)::INTEGER
        + (cve_mun IS DISTINCT FROM original.cve_mun)::INTEGER
        + (cve_loc IS DISTINCT FROM original.cve_loc)::INTEGER
        + (manzana IS DISTINCT FROM original.manzana)::INTEGER
        + (cod_postal IS DISTINCT FROM original.cod_postal)::INTEGER
        + (telefono IS DISTINCT FROM original.telefono)::INTEGER AS n_repaired
FROM repaired

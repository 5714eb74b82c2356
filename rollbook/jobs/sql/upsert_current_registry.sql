WITH incoming AS (
    SELECT
        id, TRY_CAST(h.snapshot_period AS INTEGER) AS year,
        h.federation, nom_estab, codigo_act, per_ocu
    FROM harmonized AS h JOIN raw_files USING (file_id)
    WHERE id IS NOT NULL AND h.snapshot_period SIMILAR TO '[0-9]{4}'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY year DESC, staged_at DESC, file_id DESC, row_no DESC
    ) = 1
),
sides AS (
    SELECT *, true AS is_staged FROM incoming
    UNION ALL SELECT * EXCLUDE (first_year), false FROM newest
)
SELECT
    id,
    CASE count(*) OVER (PARTITION BY id)
        WHEN 1 THEN if(is_staged, 'inserted', 'kept')
        ELSE if(is_staged, 'updated', 'stale')
    END AS action,
    * EXCLUDE (id, is_staged)
FROM sides
QUALIFY row_number() OVER (PARTITION BY id ORDER BY year DESC, is_staged DESC) = 1

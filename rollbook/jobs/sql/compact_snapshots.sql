SELECT
    * EXCLUDE (extraction_ts, raw_extra_json),
    max(extraction_ts) AS extraction_ts,
    raw_extra_json,
    count(*) AS n_copies
FROM establishments
GROUP BY ALL

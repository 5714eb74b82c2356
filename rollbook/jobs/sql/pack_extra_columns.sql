SELECT file_id, row_no, raw_extra_json FROM harmonized WHERE raw_extra_json IS NOT NULL

SELECT * FROM staged_tables

-- The rows that have both an id and a year.
SELECT * FROM readings WHERE id IS NOT NULL AND year IS NOT NULL

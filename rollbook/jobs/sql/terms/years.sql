-- The years that the store covers.
SELECT DISTINCT year FROM dated

SELECT * FROM harmonized

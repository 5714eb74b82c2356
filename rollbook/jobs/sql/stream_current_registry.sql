SELECT * FROM newest

SELECT * FROM keywords

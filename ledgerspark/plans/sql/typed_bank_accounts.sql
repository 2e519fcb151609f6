SELECT * FROM bank

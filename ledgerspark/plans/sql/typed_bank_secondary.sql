SELECT * FROM bank_secondary

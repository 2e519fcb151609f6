SELECT * FROM bank_main

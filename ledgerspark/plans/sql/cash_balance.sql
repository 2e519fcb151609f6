SELECT cash FROM cash

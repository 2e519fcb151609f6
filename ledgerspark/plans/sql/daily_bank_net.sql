SELECT "date", daily_net FROM daily_bank_net

SELECT "date", cash_balance FROM daily_cash_balance

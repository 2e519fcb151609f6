SELECT "month", net_cash_flow FROM monthly_cashflow

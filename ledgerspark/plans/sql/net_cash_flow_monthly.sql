SELECT "month", net_cash_flow FROM monthly_cashflow WHERE "month" IN (SELECT month_start FROM sel_months)

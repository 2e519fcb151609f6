SELECT "month", net_income FROM monthly_pnl WHERE "month" IN (SELECT month_start FROM sel_months)

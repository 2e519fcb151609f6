SELECT "month", expenses FROM monthly_pnl WHERE "month" IN (SELECT month_start FROM sel_months)

SELECT "month", revenue, expenses, net_income FROM monthly_pnl ORDER BY "month" LIMIT 5

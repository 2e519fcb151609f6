SELECT "month", previous, CAST(expenses - previous AS DECIMAL(38,6)) AS change, expenses
FROM (SELECT "month", expenses, LAG(expenses) OVER (ORDER BY "month") AS previous FROM monthly_pnl) w
WHERE "month" IN (SELECT month_start FROM sel_months)

SELECT 'bank_main' AS dataset, CAST(COUNT(*) AS BIGINT) AS "rows" FROM bank_main
UNION ALL SELECT 'bank_secondary', CAST(COUNT(*) AS BIGINT) FROM bank_secondary
UNION ALL SELECT 'bank', CAST(COUNT(*) AS BIGINT) FROM bank
UNION ALL SELECT 'card', CAST(COUNT(*) AS BIGINT) FROM card
UNION ALL SELECT 'payroll', CAST(COUNT(*) AS BIGINT) FROM payroll
UNION ALL SELECT 'payroll_detail', CAST(COUNT(*) AS BIGINT) FROM payroll_detail
UNION ALL SELECT 'calendar', CAST(COUNT(*) AS BIGINT) FROM calendar
UNION ALL SELECT 'fact', CAST(COUNT(*) AS BIGINT) FROM fact
UNION ALL SELECT 'monthly_pnl', CAST(COUNT(*) AS BIGINT) FROM monthly_pnl
UNION ALL SELECT 'monthly_cashflow', CAST(COUNT(*) AS BIGINT) FROM monthly_cashflow
UNION ALL SELECT 'monthly_payroll', CAST(COUNT(*) AS BIGINT) FROM monthly_payroll
UNION ALL SELECT 'daily_cash_balance', CAST(COUNT(*) AS BIGINT) FROM daily_cash_balance
UNION ALL SELECT 'expense_by_category_month', CAST(COUNT(*) AS BIGINT) FROM expense_by_category_month

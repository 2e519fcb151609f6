-- Row count of every report-page dataset; each subquery is that page query's statement.
SELECT 'overview_kpis' AS dataset, CAST(COUNT(*) AS BIGINT) AS "rows" FROM (
  SELECT d.revenue, d.expenses, d.net_income,
         CASE WHEN d.revenue <> 0 THEN CAST(d.net_income AS DOUBLE) / CAST(d.revenue AS DOUBLE) END AS margin,
         CASE WHEN y.prior <> 0 THEN CAST(y."current" - y.prior AS DOUBLE) / CAST(y.prior AS DOUBLE) END AS revenue_yoy,
         c.cash, r.runway
  FROM day_totals d, revenue_yoy y, cash c, runway r
) AS overview_kpis_rows
UNION ALL SELECT 'monthly_revenue', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT "month", revenue FROM monthly_pnl WHERE "month" IN (SELECT month_start FROM sel_months)
) AS monthly_revenue_rows
UNION ALL SELECT 'monthly_expenses', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT "month", expenses FROM monthly_pnl WHERE "month" IN (SELECT month_start FROM sel_months)
) AS monthly_expenses_rows
UNION ALL SELECT 'monthly_net_income', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT "month", net_income FROM monthly_pnl WHERE "month" IN (SELECT month_start FROM sel_months)
) AS monthly_net_income_rows
UNION ALL SELECT 'daily_cash_balance', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT "date", cash_balance FROM daily_cash_balance WHERE "date" IN (SELECT "date" FROM sel_days)
) AS daily_cash_balance_rows
UNION ALL SELECT 'net_cash_flow_monthly', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT "month", net_cash_flow FROM monthly_cashflow WHERE "month" IN (SELECT month_start FROM sel_months)
) AS net_cash_flow_monthly_rows
UNION ALL SELECT 'inflow_outflow_split', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS "month",
         CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount ELSE 0 END), 0) AS DECIMAL(38,6)) AS inflow,
         CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN -amount ELSE 0 END), 0) AS DECIMAL(38,6)) AS outflow
  FROM sel_fact GROUP BY 1
) AS inflow_outflow_split_rows
UNION ALL SELECT 'top_outflows', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount ASC, txn_date ASC NULLS LAST, transaction_id ASC NULLS LAST,
           description ASC NULLS LAST, category ASC NULLS LAST, "type" ASC NULLS LAST, balance ASC NULLS LAST,
           source ASC NULLS LAST) AS INTEGER) AS "rank",
         txn_date, transaction_id, description, category, "type", amount, balance, source
  FROM sel_fact WHERE amount < 0
  QUALIFY "rank" <= 10
) AS top_outflows_rows
UNION ALL SELECT 'top_expense_categories', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY expenses DESC, category ASC) AS INTEGER) AS "rank", category, expenses
  FROM category_expenses WHERE expenses > 0
  QUALIFY "rank" <= 10
) AS top_expense_categories_rows
UNION ALL SELECT 'expense_mom_waterfall', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT "month", previous, CAST(expenses - previous AS DECIMAL(38,6)) AS change, expenses
  FROM (SELECT "month", expenses, LAG(expenses) OVER (ORDER BY "month") AS previous FROM monthly_pnl) w
  WHERE "month" IN (SELECT month_start FROM sel_months)
) AS expense_mom_waterfall_rows
UNION ALL SELECT 'expense_transactions', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT txn_date, transaction_id, description, COALESCE(NULLIF(category, ''), '(Uncategorized)') AS category,
         "type", source, CAST(-amount AS DECIMAL(20,6)) AS expense
  FROM sel_fact WHERE amount < 0
) AS expense_transactions_rows
UNION ALL SELECT 'payroll_summary', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT m.month_start AS "month",
         CAST(COALESCE(p.gross_pay, 0) AS DECIMAL(38,6)) AS gross,
         CAST(COALESCE(p.net_pay, 0) AS DECIMAL(38,6)) AS net,
         CAST(COALESCE(p.gross_pay, 0) - COALESCE(p.net_pay, 0) AS DECIMAL(38,6)) AS deductions,
         CAST(COALESCE(p.federal_tax, 0) + COALESCE(p.provincial_tax, 0) AS DECIMAL(38,6)) AS taxes,
         CAST(COALESCE(p.cpp, 0) + COALESCE(p.ei, 0) AS DECIMAL(38,6)) AS employee_contributions,
         CAST(COALESCE(p.employer_cpp, 0) + COALESCE(p.employer_ei, 0) AS DECIMAL(38,6)) AS employer_contributions,
         CAST(COALESCE(p.travel_reimbursement, 0) AS DECIMAL(38,6)) AS travel,
         CASE WHEN r.revenue <> 0 THEN CAST(COALESCE(p.net_pay, 0) AS DOUBLE) / CAST(r.revenue AS DOUBLE) END AS share,
         CAST(COALESCE(h.headcount, 0) AS BIGINT) AS headcount
  FROM sel_months m
  LEFT JOIN monthly_payroll p ON p."month" = m.month_start
  LEFT JOIN monthly_pnl r ON r."month" = m.month_start
  LEFT JOIN payroll_headcount h ON h."month" = m.month_start
) AS payroll_summary_rows

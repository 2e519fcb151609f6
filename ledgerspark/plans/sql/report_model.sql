-- Views and measures over the signed transactions, which the tests register as table
-- fact; they follow the definitions of ledger_model.sql.
day_sums AS (
  SELECT txn_date AS "date",
         coalesce(sum(amount) FILTER (amount > 0), 0) AS inflow,
         coalesce(-sum(amount) FILTER (amount < 0), 0) AS outflow,
         sum(amount) AS net,
         sum(amount) FILTER (source IN ('Main', 'Secondary')) AS bank_net
  FROM fact
  GROUP BY ALL
),
monthly_pnl AS (
  SELECT month_start AS "month", coalesce(sum(inflow), 0)::DECIMAL(38,6) AS revenue,
         coalesce(sum(outflow), 0)::DECIMAL(38,6) AS expenses, sum(net)::DECIMAL(38,6) AS net_income
  FROM calendar LEFT JOIN day_sums USING ("date")
  GROUP BY ALL
),
monthly_cashflow AS (
  SELECT date_trunc('month', "date")::DATE AS "month", sum(net)::DECIMAL(38,6) AS net_cash_flow
  FROM day_sums
  GROUP BY ALL
),
daily_bank_net AS (
  SELECT "date", coalesce(bank_net, 0)::DECIMAL(38,6) AS daily_net
  FROM calendar LEFT JOIN day_sums USING ("date")
),
daily_cash_balance AS (
  -- all movements up to the end of each day
  SELECT d."date", sum(e.daily_net)::DECIMAL(38,6) AS cash_balance
  FROM daily_bank_net d JOIN daily_bank_net e ON e."date" <= d."date"
  GROUP BY ALL
),
expense_by_category_month AS (
  SELECT date_trunc('month', txn_date)::DATE AS "month", if(category = '' OR category IS NULL, '(Uncategorized)', category) AS category,
         coalesce(-sum(amount) FILTER (amount < 0), 0)::DECIMAL(38,6) AS expenses
  FROM fact
  GROUP BY ALL
),
daily_burn AS (
  SELECT c."date", c.month_start,
         CAST(SUM(COALESCE(SUM(CASE WHEN f.amount < 0 THEN -f.amount ELSE 0 END), 0))
              OVER (PARTITION BY c.month_start ORDER BY c."date" ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) AS burn_mtd
  FROM calendar c LEFT JOIN fact f ON f.txn_date = c."date"
  GROUP BY c."date", c.month_start
),
sel_fact AS (
  SELECT f.* FROM fact f WHERE f.txn_date IN (SELECT "date" FROM sel_days)
),
day_totals AS (
  SELECT CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount ELSE 0 END), 0) AS DECIMAL(38,6)) AS revenue,
         CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN -amount ELSE 0 END), 0) AS DECIMAL(38,6)) AS expenses,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,6)) AS net_income
  FROM sel_fact
),
revenue_yoy AS (
  SELECT d.revenue AS "current",
         CAST((SELECT COALESCE(SUM(CASE WHEN f.amount > 0 THEN f.amount ELSE 0 END), 0)
               FROM fact f, prior_range r
               WHERE f.txn_date BETWEEN r.prior_start AND r.prior_end
                 AND f.txn_date IN (SELECT "date" FROM calendar)) AS DECIMAL(38,6)) AS prior
  FROM day_totals d
),
cash AS (
  SELECT (SELECT cash_balance FROM daily_cash_balance WHERE "date" = (SELECT d FROM last_day_selected)) AS cash
),
runway AS (
  SELECT CASE WHEN b.burn_mtd <> 0 THEN CAST(c.cash_balance AS DOUBLE) / CAST(b.burn_mtd AS DOUBLE) END AS runway
  FROM (SELECT 1 AS k) one
  LEFT JOIN daily_cash_balance c ON c."date" = (SELECT d FROM last_day_selected)
  LEFT JOIN daily_burn b ON b."date" = (SELECT d FROM last_day_selected)
),
category_expenses AS (
  SELECT category, CAST(SUM(expenses) AS DECIMAL(38,6)) AS expenses
  FROM expense_by_category_month WHERE "month" IN (SELECT month_start FROM sel_months)
  GROUP BY category
),
payroll_headcount AS (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS "month", COUNT(DISTINCT transaction_id) AS headcount
  FROM fact WHERE source = 'Payroll' GROUP BY 1
)

SELECT s.selection, c.month_start AS "month", CAST(COUNT(*) AS BIGINT) AS days,
  CAST(COALESCE(SUM(d.inflow), 0) AS DECIMAL(38,6)) AS revenue, CAST(COALESCE(SUM(d.outflow), 0) AS DECIMAL(38,6)) AS expenses,
  any_value(p.revenue) AS month_revenue, any_value(p.expenses) AS month_expenses,
  CAST(COALESCE(any_value(m.net_pay), 0) AS DECIMAL(38,6)) AS month_net_pay
FROM calendar c
JOIN (VALUES ('days'), ('months')) s(selection)
  ON (s.selection = 'days' AND c."date" IN ('2024-02-29', '2024-07-01', '2024-07-15', '2024-12-24'))
  OR (s.selection = 'months' AND c.month_start IN ('2023-12-01', '2024-12-01'))
LEFT JOIN day_sums d ON d."date" = c."date"
LEFT JOIN monthly_pnl p ON p."month" = c.month_start
LEFT JOIN monthly_payroll m ON m."month" = c.month_start
GROUP BY ALL

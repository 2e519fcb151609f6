SELECT "month", basis, payroll, revenue,
  CAST(payroll AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS share, prior_payroll,
  (CAST(payroll AS DOUBLE) - CAST(prior_payroll AS DOUBLE)) / NULLIF(CAST(prior_payroll AS DOUBLE), 0) AS yoy
FROM (
  SELECT p."month", b.basis, p.revenue,
    CAST(COALESCE(CASE b.basis WHEN 'net_pay' THEN now.net_pay ELSE now.gross_pay END, 0) AS DECIMAL(38,6)) AS payroll,
    CAST(COALESCE(CASE b.basis WHEN 'net_pay' THEN ago.net_pay ELSE ago.gross_pay END, 0) AS DECIMAL(38,6)) AS prior_payroll
  FROM monthly_pnl p CROSS JOIN (VALUES ('net_pay'), ('gross_pay')) b(basis)
  LEFT JOIN monthly_payroll now ON now."month" = p."month"
  LEFT JOIN monthly_payroll ago ON ago."month" + INTERVAL 12 MONTH = p."month"
)

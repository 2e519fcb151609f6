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

SELECT CAST(COALESCE(SUM(employer_cpp), 0) + COALESCE(SUM(employer_ei), 0) AS DECIMAL(38,6)) AS employer_contributions
FROM monthly_payroll WHERE "month" IN (SELECT month_start FROM sel_months)

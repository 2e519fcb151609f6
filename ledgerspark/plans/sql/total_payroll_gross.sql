SELECT CAST(COALESCE(SUM(gross_pay), 0) AS DECIMAL(38,6)) AS gross_pay
FROM monthly_payroll WHERE "month" IN (SELECT month_start FROM sel_months)

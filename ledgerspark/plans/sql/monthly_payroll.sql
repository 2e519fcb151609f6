SELECT * FROM monthly_payroll

SELECT * FROM monthly_payroll WHERE "month" IN (SELECT month_start FROM sel_months)

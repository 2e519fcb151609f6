SELECT * FROM payroll_detail

SELECT CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS employees
FROM sel_fact WHERE source = 'Payroll'

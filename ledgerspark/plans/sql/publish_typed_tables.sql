SELECT 'bank_main' AS table_name, CAST(COUNT(*) AS BIGINT) AS "rows" FROM bank_main
UNION ALL SELECT 'bank_secondary', CAST(COUNT(*) AS BIGINT) FROM bank_secondary
UNION ALL SELECT 'bank', CAST(COUNT(*) AS BIGINT) FROM bank
UNION ALL SELECT 'card', CAST(COUNT(*) AS BIGINT) FROM card
UNION ALL SELECT 'payroll', CAST(COUNT(*) AS BIGINT) FROM payroll
UNION ALL SELECT 'payroll_detail', CAST(COUNT(*) AS BIGINT) FROM payroll_detail

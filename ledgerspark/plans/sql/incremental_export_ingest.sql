SELECT 'bank_main_raw' AS feed, CAST(COUNT(DISTINCT export_file) AS BIGINT) AS files, CAST(COUNT(*) AS BIGINT) AS "rows" FROM bank_main_raw
UNION ALL SELECT 'bank_secondary_raw', CAST(COUNT(DISTINCT export_file) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM bank_secondary_raw
UNION ALL SELECT 'card_raw', CAST(COUNT(DISTINCT export_file) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM card_raw
UNION ALL SELECT 'payroll_raw', CAST(COUNT(DISTINCT export_file) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM payroll_raw
UNION ALL SELECT 'payroll_detail_raw', CAST(COUNT(DISTINCT export_file) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM payroll_detail_raw

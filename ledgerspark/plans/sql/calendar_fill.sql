SELECT c."date", CAST(COUNT(f.source) AS BIGINT) AS txn_rows, CAST(SUM(f.amount) AS DECIMAL(38,6)) AS net_amount
FROM calendar c LEFT JOIN fact f ON f.txn_date = c."date"
GROUP BY c."date"

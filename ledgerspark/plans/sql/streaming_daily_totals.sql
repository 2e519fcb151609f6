SELECT txn_date, source, CAST(COUNT(*) AS BIGINT) AS txn_rows,
  CAST(SUM(amount) AS DECIMAL(38,6)) AS net_amount
FROM fact
GROUP BY txn_date, source

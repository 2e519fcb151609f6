SELECT CAST(year(txn_date) AS INTEGER) AS "year", CAST(COUNT(*) AS BIGINT) AS "rows",
  CAST(SUM(amount) AS DECIMAL(38,6)) AS net_amount
FROM fact
GROUP BY 1

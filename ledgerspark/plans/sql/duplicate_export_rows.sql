SELECT txn_date, transaction_id, description, category, "type", amount, balance, source,
  CAST(COUNT(*) AS BIGINT) AS copies
FROM fact
GROUP BY txn_date, transaction_id, description, category, "type", amount, balance, source
HAVING COUNT(*) > 1

SELECT txn_date, transaction_id, description, COALESCE(NULLIF(category, ''), '(Uncategorized)') AS category,
       "type", amount, balance, source
FROM fact

SELECT txn_date, transaction_id, description, category, "type", amount, balance, source
FROM fact

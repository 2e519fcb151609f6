SELECT txn_date, transaction_id, description, COALESCE(NULLIF(category, ''), '(Uncategorized)') AS category,
       "type", source, CAST(-amount AS DECIMAL(20,6)) AS expense
FROM sel_fact WHERE amount < 0

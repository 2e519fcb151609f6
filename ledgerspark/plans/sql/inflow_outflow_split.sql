SELECT CAST(date_trunc('month', txn_date) AS DATE) AS "month",
       CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount ELSE 0 END), 0) AS DECIMAL(38,6)) AS inflow,
       CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN -amount ELSE 0 END), 0) AS DECIMAL(38,6)) AS outflow
FROM sel_fact GROUP BY 1

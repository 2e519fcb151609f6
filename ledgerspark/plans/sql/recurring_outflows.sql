SELECT
  description,
  CAST(sum(n) AS BIGINT) AS outflow_rows,
  CAST(count(*) AS BIGINT) AS months_active,
  min(month) AS first_month,
  max(month) AS last_month,
  CAST(date_diff('month', min(month), max(month)) + 1 AS INTEGER) AS span_months,
  count(*) / (date_diff('month', min(month), max(month)) + 1) AS coverage,
  CAST(sum(outflow) AS DECIMAL(38,6)) AS total_outflow,
  CAST(sum(outflow) / count(*) AS DECIMAL(38,6)) AS avg_monthly_outflow,
  count(*) >= 3 AND count(*) / (date_diff('month', min(month), max(month)) + 1) >= 0.75 AS recurring
FROM (
  SELECT description, CAST(date_trunc('month', txn_date) AS DATE) AS month, sum(-amount) AS outflow, count(*) AS n
  FROM fact
  WHERE amount < 0 AND txn_date IS NOT NULL
  GROUP BY 1, 2
) m
GROUP BY description

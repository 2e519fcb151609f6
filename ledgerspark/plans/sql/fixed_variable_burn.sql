SELECT
  month,
  CAST(COALESCE(sum(outflow) FILTER (WHERE recurring), 0) AS DECIMAL(38,6)) AS fixed_outflow,
  CAST(COALESCE(sum(outflow) FILTER (WHERE NOT recurring), 0) AS DECIMAL(38,6)) AS variable_outflow,
  CAST(sum(outflow) AS DECIMAL(38,6)) AS total_outflow,
  CAST(COALESCE(sum(outflow) FILTER (WHERE recurring), 0) AS DOUBLE) / NULLIF(CAST(sum(outflow) AS DOUBLE), 0) AS fixed_share
FROM (
  SELECT m.month, m.outflow,
         d.months_active >= 3 AND d.months_active / (date_diff('month', d.first_month, d.last_month) + 1) >= 0.75 AS recurring
  FROM (
    SELECT description, CAST(date_trunc('month', txn_date) AS DATE) AS month, sum(-amount) AS outflow
    FROM fact WHERE amount < 0 AND txn_date IS NOT NULL GROUP BY 1, 2
  ) m
  JOIN (
    SELECT description, count(*) AS months_active, min(month) AS first_month, max(month) AS last_month
    FROM (
      SELECT DISTINCT description, CAST(date_trunc('month', txn_date) AS DATE) AS month
      FROM fact WHERE amount < 0 AND txn_date IS NOT NULL
    ) x GROUP BY description
  ) d ON m.description IS NOT DISTINCT FROM d.description
) f
GROUP BY month

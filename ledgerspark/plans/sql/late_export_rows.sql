SELECT feed, CAST(date_trunc('month', CAST(exported_at AS DATE)) AS DATE) AS export_month,
  CAST(COUNT(*) AS BIGINT) AS late_rows, CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM (
  SELECT feed, exported_at, CAST(exported_at AS DATE) - parsed AS delay
  FROM date_checked
  WHERE parsed IS NOT NULL
)
WHERE delay > 14
GROUP BY 1, 2

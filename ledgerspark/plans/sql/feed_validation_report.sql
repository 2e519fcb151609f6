SELECT feed, "column",
  CAST(COUNT(*) AS BIGINT) AS "rows",
  CAST(COUNT(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
  CAST(COUNT(*) FILTER (WHERE status IN ('null', 'empty')) AS BIGINT) AS missing,
  CAST(COUNT(*) FILTER (WHERE status = 'unparsed') AS BIGINT) AS unparsed,
  CAST(COUNT(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected
FROM (
  SELECT feed, "column", status FROM date_checked
  UNION ALL
  SELECT feed, "column", status FROM money_checked
)
GROUP BY feed, "column"

SELECT text, CASE WHEN status = 'ok' THEN "value" END AS "value", status, CAST(COUNT(*) AS BIGINT) AS "rows"
FROM money_checked
GROUP BY text, "value", status

SELECT text, CASE WHEN status = 'ok' THEN parsed END AS parsed, status, CAST(COUNT(*) AS BIGINT) AS "rows"
FROM date_checked
GROUP BY text, parsed, status

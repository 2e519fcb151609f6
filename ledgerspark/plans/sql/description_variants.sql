SELECT description_key, description, "rows",
  CAST(count(*) OVER (PARTITION BY description_key) AS BIGINT) AS variants,
  first_value(description) OVER (
    PARTITION BY description_key ORDER BY "rows" DESC, description ASC NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
  ) AS canonical
FROM (
  SELECT lower(nfc_normalize(description)) AS description_key, description, CAST(count(*) AS BIGINT) AS "rows"
  FROM fact
  GROUP BY description
)

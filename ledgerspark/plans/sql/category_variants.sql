SELECT category_key, category, "rows",
  CAST(count(*) OVER (PARTITION BY category_key) AS BIGINT) AS variants,
  first_value(category) OVER (
    PARTITION BY category_key ORDER BY "rows" DESC, category ASC NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
  ) AS canonical
FROM (
  SELECT lower(trim(category)) AS category_key, category, CAST(count(*) AS BIGINT) AS "rows"
  FROM fact
  GROUP BY category
)

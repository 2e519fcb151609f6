SELECT "current", prior,
       CASE WHEN prior <> 0 THEN CAST("current" - prior AS DOUBLE) / CAST(prior AS DOUBLE) END AS revenue_yoy
FROM revenue_yoy

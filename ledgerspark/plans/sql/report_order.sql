SELECT CAST(ROW_NUMBER() OVER (ORDER BY "month" ASC NULLS LAST, expenses DESC, category ASC) AS BIGINT) AS position,
       "month", category, expenses
FROM expense_by_category_month

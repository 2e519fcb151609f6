SELECT CAST(ROW_NUMBER() OVER (ORDER BY expenses DESC, category ASC) AS INTEGER) AS "rank", category, expenses
FROM category_expenses WHERE expenses > 0
QUALIFY "rank" <= 10

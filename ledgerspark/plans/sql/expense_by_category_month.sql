SELECT "month", category, expenses FROM expense_by_category_month

SELECT category, expenses FROM category_expenses

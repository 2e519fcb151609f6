SELECT c."date", c.month_start, c."date" IN (SELECT "date" FROM sel_days) AS selected
FROM calendar c WHERE c.month_start IN (SELECT month_start FROM sel_months)

SELECT d.revenue, d.expenses, d.net_income,
       CASE WHEN d.revenue <> 0 THEN CAST(d.net_income AS DOUBLE) / CAST(d.revenue AS DOUBLE) END AS margin,
       CASE WHEN y.prior <> 0 THEN CAST(y."current" - y.prior AS DOUBLE) / CAST(y.prior AS DOUBLE) END AS revenue_yoy,
       c.cash, r.runway
FROM day_totals d, revenue_yoy y, cash c, runway r

SELECT n.net_pay, r.revenue,
       CASE WHEN r.revenue <> 0 THEN CAST(n.net_pay AS DOUBLE) / CAST(r.revenue AS DOUBLE) END AS share
FROM total_payroll_net n,
     (SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,6)) AS revenue
      FROM monthly_pnl WHERE "month" IN (SELECT month_start FROM sel_months)) r

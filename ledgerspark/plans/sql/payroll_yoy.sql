SELECT n.net_pay AS "current", p.prior,
       CASE WHEN p.prior <> 0 THEN CAST(n.net_pay - p.prior AS DOUBLE) / CAST(p.prior AS DOUBLE) END AS payroll_yoy
FROM total_payroll_net n,
     (SELECT CAST(COALESCE(SUM(net_pay), 0) AS DECIMAL(38,6)) AS prior
      FROM monthly_payroll
      WHERE "month" IN (SELECT CAST(month_start - INTERVAL 12 MONTH AS DATE) FROM sel_months)
        AND "month" IN (SELECT month_start FROM months)) p

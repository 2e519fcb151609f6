SELECT
  CASE WHEN p.payments IS NOT NULL THEN p.employee_id ELSE s.employee_id END AS employee_id,
  CASE WHEN p.payments IS NOT NULL THEN p.pay_date ELSE s.pay_date END AS pay_date,
  CAST(COALESCE(p.payments, 0) AS BIGINT) AS payments,
  p.paid,
  CAST(COALESCE(s.slips, 0) AS BIGINT) AS slips,
  s.slip_net,
  CASE
    WHEN p.payments IS NOT NULL AND s.slips IS NOT NULL THEN 'matched'
    WHEN p.payments IS NOT NULL THEN 'payment_only'
    ELSE 'slip_only'
  END AS status
FROM (
  SELECT employee_id, pay_date, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,6)) AS paid
  FROM payroll GROUP BY employee_id, pay_date
) p
FULL OUTER JOIN (
  SELECT employee_id, pay_date, count(*) AS slips, CAST(sum(net_pay) AS DECIMAL(38,6)) AS slip_net
  FROM payroll_detail GROUP BY employee_id, pay_date
) s
ON p.employee_id = s.employee_id AND p.pay_date = s.pay_date

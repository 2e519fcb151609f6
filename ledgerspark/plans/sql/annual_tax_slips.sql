SELECT employee_id, year(pay_date) AS "year",
  arg_max(employee_name, (pay_date, employee_name)) FILTER (employee_name IS NOT NULL) AS employee_name,
  count(*) AS slips,
  COALESCE(sum(gross_pay), 0) AS gross_pay, COALESCE(sum(federal_tax), 0) AS federal_tax,
  COALESCE(sum(provincial_tax), 0) AS provincial_tax, COALESCE(sum(cpp), 0) AS cpp, COALESCE(sum(ei), 0) AS ei,
  COALESCE(sum(other_deductions), 0) AS other_deductions, COALESCE(sum(net_pay), 0) AS net_pay,
  COALESCE(sum(employer_cpp), 0) AS employer_cpp, COALESCE(sum(employer_ei), 0) AS employer_ei,
  COALESCE(sum(tips), 0) AS tips, COALESCE(sum(travel_reimbursement), 0) AS travel_reimbursement
FROM (SELECT DISTINCT * FROM payroll_detail)
WHERE employee_id IS NOT NULL AND pay_date IS NOT NULL
GROUP BY ALL

SELECT
  employee_id, employee_name, "role", pay_date, gross_pay,
  CAST(federal_tax + provincial_tax + cpp + ei + other_deductions AS DECIMAL(38,6)) AS deductions,
  net_pay,
  CAST(net_pay - (gross_pay - (federal_tax + provincial_tax + cpp + ei + other_deductions)) AS DECIMAL(38,6)) AS difference,
  missing_terms,
  CASE
    WHEN missing_terms = 0 AND net_pay = gross_pay - (federal_tax + provincial_tax + cpp + ei + other_deductions) THEN 'balanced'
    WHEN missing_terms = 0 THEN 'unbalanced'
    WHEN missing_terms = 1 THEN 'recoverable'
    ELSE 'incomplete'
  END AS status,
  CASE WHEN missing_terms = 1 THEN
    CASE
      WHEN gross_pay IS NULL THEN 'gross_pay'
      WHEN federal_tax IS NULL THEN 'federal_tax'
      WHEN provincial_tax IS NULL THEN 'provincial_tax'
      WHEN cpp IS NULL THEN 'cpp'
      WHEN ei IS NULL THEN 'ei'
      WHEN other_deductions IS NULL THEN 'other_deductions'
      ELSE 'net_pay'
    END
  END AS recovered_term,
  CAST(CASE WHEN missing_terms = 1 THEN
    CASE
      WHEN gross_pay IS NULL THEN net_pay + federal_tax + provincial_tax + cpp + ei + other_deductions
      WHEN net_pay IS NULL THEN gross_pay - federal_tax - provincial_tax - cpp - ei - other_deductions
      WHEN federal_tax IS NULL THEN gross_pay - net_pay - provincial_tax - cpp - ei - other_deductions
      WHEN provincial_tax IS NULL THEN gross_pay - net_pay - federal_tax - cpp - ei - other_deductions
      WHEN cpp IS NULL THEN gross_pay - net_pay - federal_tax - provincial_tax - ei - other_deductions
      WHEN ei IS NULL THEN gross_pay - net_pay - federal_tax - provincial_tax - cpp - other_deductions
      ELSE gross_pay - net_pay - federal_tax - provincial_tax - cpp - ei
    END
  END AS DECIMAL(38,6)) AS recovered_value
FROM (
  SELECT *,
    CAST((gross_pay IS NULL)::INT + (federal_tax IS NULL)::INT + (provincial_tax IS NULL)::INT + (cpp IS NULL)::INT
      + (ei IS NULL)::INT + (other_deductions IS NULL)::INT + (net_pay IS NULL)::INT AS INTEGER) AS missing_terms
  FROM payroll_detail
) s

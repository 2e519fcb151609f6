SELECT net_pay FROM total_payroll_net

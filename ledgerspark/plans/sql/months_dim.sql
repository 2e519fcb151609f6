SELECT month_start FROM months

SELECT net_income FROM day_totals

SELECT revenue FROM day_totals

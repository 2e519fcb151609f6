SELECT expenses FROM day_totals

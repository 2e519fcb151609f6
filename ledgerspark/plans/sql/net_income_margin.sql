SELECT CASE WHEN revenue <> 0 THEN CAST(net_income AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin FROM day_totals

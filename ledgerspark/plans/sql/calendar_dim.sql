SELECT "date", month_start, "year", "quarter", "month", year_month FROM calendar

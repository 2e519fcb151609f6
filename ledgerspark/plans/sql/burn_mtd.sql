SELECT "date", burn_mtd FROM daily_burn WHERE "date" IN (SELECT "date" FROM sel_days)

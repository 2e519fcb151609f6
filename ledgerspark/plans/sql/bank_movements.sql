SELECT txn_date, amount FROM fact WHERE source IN ('Main', 'Secondary')

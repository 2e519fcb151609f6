SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount ASC, txn_date ASC NULLS LAST, transaction_id ASC NULLS LAST,
         description ASC NULLS LAST, category ASC NULLS LAST, "type" ASC NULLS LAST, balance ASC NULLS LAST,
         source ASC NULLS LAST) AS INTEGER) AS "rank",
       txn_date, transaction_id, description, category, "type", amount, balance, source
FROM sel_fact WHERE amount < 0
QUALIFY "rank" <= 10

SELECT CAST(COUNT(*) AS BIGINT) AS fact_rows FROM fact

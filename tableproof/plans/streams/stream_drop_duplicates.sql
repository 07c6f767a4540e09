SELECT *, count(*) - 1 AS copies_dropped FROM retail_payments GROUP BY ALL

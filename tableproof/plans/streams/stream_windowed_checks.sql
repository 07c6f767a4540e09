SELECT (load_ts::DATE - days_before)::TIMESTAMP AS window_start, count(*) AS row_count,
       count(*) FILTER (null_customer) AS null_customer_rows,
       count(*) FILTER (bad_status) AS bad_status_rows,
       count(*) FILTER (early_shipping) AS early_shipping_rows,
       count(*) FILTER (null_customer OR bad_status OR early_shipping) AS faulty_rows,
       100 * faulty_rows > 5 * row_count AS alert
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_before FROM {{order_faults}})
GROUP BY window_start

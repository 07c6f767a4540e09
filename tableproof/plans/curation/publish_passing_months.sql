SELECT date_trunc('month', load_ts)::DATE AS load_month, count(*) AS row_count,
       count(*) FILTER (no_customer OR bad_status) AS faulty_rows,
       100 * faulty_rows <= 4 * row_count AS published,
       if(published, row_count, 0) AS published_rows, if(published, 0, row_count) AS held_rows
FROM {{order_faults}}
GROUP BY load_month

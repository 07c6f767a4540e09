WITH slices AS (
    SELECT concat_ws(',', if(grouping(load_month) = 0, 'load_month', NULL),
                     if(grouping(status) = 0, 'status', NULL),
                     if(grouping(country) = 0, 'country', NULL)) AS slice_columns,
           load_month, status, country, count(*) AS row_count,
           count(*) FILTER (shipped_date < order_date) AS violation_count
    FROM (SELECT *, date_trunc('month', load_ts)::DATE AS load_month FROM {{orders_with_country}})
    GROUP BY CUBE (load_month, status, country)
)
SELECT *,
       violation_count / row_count / (max(violation_count) OVER () / max(row_count) OVER ()) AS lift
FROM slices
QUALIFY violation_count >= 2
    AND violation_count * max(row_count) OVER () >= 2 * row_count * max(violation_count) OVER ()

WITH calendar AS (
    SELECT unnest(generate_series(min(load_ts)::DATE, max(load_ts)::DATE, INTERVAL 1 DAY))::DATE
               AS load_day
    FROM retail_orders
), daily AS (
    SELECT load_day, count(order_id) AS row_count,
           count(order_id) FILTER (customer_id IS NULL) AS null_customer_rows,
           count(*) FILTER (load_ts > order_date + INTERVAL 48 HOUR) AS late_rows
    FROM calendar LEFT JOIN retail_orders ON load_ts::DATE = load_day
    GROUP BY load_day
)
SELECT *,
       if(count(*) OVER history = 28, sum(row_count) OVER history, NULL)::BIGINT AS trailing_rows,
       CASE WHEN 56 * row_count < trailing_rows THEN 'low'
            WHEN 14 * row_count > trailing_rows THEN 'high'
            WHEN trailing_rows IS NOT NULL THEN 'ok'
       END AS volume_alert
FROM daily
WINDOW history AS (ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)

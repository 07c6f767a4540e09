WITH compared AS (
    SELECT order_id, count(b.order_id) > 0 AS in_baseline, count(c.order_id) AS current_rows,
           concat_ws(',',
               if(bool_or(c.customer_id IS DISTINCT FROM b.customer_id), 'customer_id', NULL),
               if(bool_or(c.order_date IS DISTINCT FROM b.order_date), 'order_date', NULL),
               if(bool_or(c.shipped_date IS DISTINCT FROM b.shipped_date), 'shipped_date', NULL),
               if(bool_or(c.status IS DISTINCT FROM b.status), 'status', NULL),
               if(bool_or(c.load_ts IS DISTINCT FROM b.load_ts), 'load_ts', NULL)) AS differing
    FROM baseline_orders AS b FULL JOIN retail_orders AS c USING (order_id)
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN NOT in_baseline THEN 'added'
            WHEN current_rows = 0 THEN 'removed'
            WHEN differing <> '' THEN 'changed'
            WHEN current_rows > 1 THEN 'duplicated'
       END AS change_type,
       current_rows, if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change_type IS NOT NULL

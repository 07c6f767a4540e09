WITH letters(small, capital) AS (
    VALUES ('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
), inputs AS (
    SELECT 'retail_customers' AS table_name, * FROM retail_customers
    UNION ALL BY NAME SELECT 'retail_orders' AS table_name, * FROM retail_orders
    UNION ALL BY NAME SELECT 'retail_payments' AS table_name, * FROM retail_payments
), fixed AS (
    SELECT own.*, translate(trim(coalesce(country, own.status, method), ' '), small, capital) AS tidy,
           nullif(translate(trim(email, ' '), capital, small), '') AS new_email,
           if(country IS NOT NULL AND tidy IN ('IN', 'US', 'GB', 'DE', 'AU', 'SG'), tidy, country)
               AS new_country,
           if(own.status IS NOT NULL AND tidy IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'),
              tidy, own.status) AS new_status,
           if(method IS NOT NULL AND tidy IN ('CARD', 'UPI', 'NET_BANKING', 'WALLET'), tidy, method)
               AS new_method,
           coalesce(own.customer_id, trusted.customer_id) AS new_customer,
           coalesce(own.order_date, trusted.order_date) AS new_date
    FROM letters, inputs AS own
    LEFT JOIN baseline_orders AS trusted
        ON if(table_name = 'retail_orders', own.order_id, NULL) = trusted.order_id
)
SELECT table_name, new_customer AS customer_id, new_email AS email, new_country AS country,
       created_at, order_id, new_date AS order_date, shipped_date, new_status AS status, load_ts,
       payment_id, amount + 0e0 AS amount, new_method AS method, paid_at, count(*) AS source_rows,
       count(*) FILTER (
           (fixed.customer_id, fixed.email, fixed.country, fixed.order_date, fixed.status, fixed.method)
           IS DISTINCT FROM (new_customer, new_email, new_country, new_date, new_status, new_method)
       ) AS repaired_rows
FROM fixed
GROUP BY ALL

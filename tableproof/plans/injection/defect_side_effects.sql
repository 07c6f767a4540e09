WITH staged AS (
    SELECT 'before' AS stage, * FROM {{marked_rows}}
    UNION ALL SELECT 'after', * FROM {{damaged_rows}}
), checked AS (
    SELECT stage, defect_type,
           (customer_id IN (SELECT customer_id FROM retail_customers)) IS NOT TRUE AS no_customer,
           count(*) OVER (PARTITION BY stage, order_id) > 1 AS repeated_key,
           shipped_date < order_date AS early_shipping,
           load_ts < order_date AS early_load,
           status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED') AS bad_status,
           status IN ('PLACED', 'CANCELLED') AND shipped_date IS NOT NULL AS unexpected_shipping
    FROM staged
    WHERE table_name = 'orders' AND defect_type IS NOT NULL
    UNION ALL BY NAME SELECT defect_type FROM {{standard_defects}} WHERE table_name = 'orders'
)
SELECT defect_type, check_name,
       count(*) FILTER (flagged AND stage = 'before') AS flagged_before,
       count(*) FILTER (flagged AND stage = 'after') AS flagged_after
FROM checked
UNPIVOT INCLUDE NULLS (flagged FOR check_name IN (COLUMNS(* EXCLUDE (stage, defect_type))))
GROUP BY ALL

SELECT rule_name, * EXCLUDE (rule_name, broken)
FROM (
    SELECT *,
           shipped_date < order_date AS shipped_before_order,
           load_ts < order_date AS loaded_before_order,
           order_date < TIMESTAMP '2024-01-01' AS order_before_range,
           order_date >= TIMESTAMP '2026-01-01' AS future_order_date,
           status IN ('SHIPPED', 'DELIVERED') AND shipped_date IS NULL AS shipped_date_missing,
           status IN ('PLACED', 'CANCELLED') AND shipped_date IS NOT NULL AS shipped_date_unexpected
    FROM retail_orders
)
UNPIVOT (broken FOR rule_name IN (shipped_before_order, loaded_before_order, order_before_range,
                                  future_order_date, shipped_date_missing, shipped_date_unexpected))
WHERE broken

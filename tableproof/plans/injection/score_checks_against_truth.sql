WITH judged_keys AS (
    SELECT detector.defect_type, key_value,
           bool_or(damaged.defect_type = detector.defect_type) IS TRUE AS hit,
           CASE detector.defect_type
               WHEN 'null_customer_id' THEN bool_or(customer_id IS NULL)
               WHEN 'negative_quantity' THEN bool_or(quantity <= 0)
               WHEN 'duplicate_order_id' THEN count(*) > 1
               WHEN 'shipped_before_order' THEN bool_or(shipped_date < order_date)
               WHEN 'invalid_status'
                   THEN bool_or(status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED'))
               WHEN 'orphan_customer_id'
                   THEN bool_or(customer_id IS NOT NULL
                                AND customer_id NOT IN (SELECT customer_id FROM retail_customers))
               WHEN 'malformed_email' THEN bool_or(email NOT LIKE '%@%')
               WHEN 'future_order_date' THEN bool_or(order_date >= TIMESTAMP '2026-01-01')
           END IS TRUE AS flagged
    FROM {{standard_defects}} AS detector LEFT JOIN {{damaged_rows}} AS damaged USING (table_name)
    GROUP BY detector.defect_type, key_value
)
SELECT defect_type,
       count(key_value) FILTER (hit AND flagged) AS true_positives,
       count(key_value) FILTER (flagged AND NOT hit) AS false_positives,
       count(key_value) FILTER (hit AND NOT flagged) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_score
FROM judged_keys
GROUP BY defect_type

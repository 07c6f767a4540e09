WITH used AS (
    SELECT DISTINCT * FROM retail_payments
    WHERE order_id IS NOT NULL AND paid_at IS NOT NULL AND isfinite(amount) AND amount > 0
)
SELECT own.*, first(other.payment_id ORDER BY other.paid_at, other.payment_id) AS earlier_payment_id,
       min(other.paid_at) AS earlier_paid_at
FROM used AS own JOIN used AS other
    ON own.order_id = other.order_id AND own.amount = other.amount
    AND own.method IS NOT DISTINCT FROM other.method AND own.payment_id <> other.payment_id
WHERE other.paid_at >= own.paid_at - INTERVAL 300 SECOND
    AND (other.paid_at, other.payment_id) < (own.paid_at, own.payment_id)
GROUP BY ALL

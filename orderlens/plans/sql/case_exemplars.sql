WITH c AS (
    SELECT order_id, order_status, order_delivered_customer_date AS a, order_delivered_carrier_date AS k,
           CAST(datediff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days
    FROM purchase_orders
),
cases AS (
    SELECT 'not_applicable' AS case_name, min(order_id) AS order_id FROM c WHERE delay_days IS NULL
    UNION ALL SELECT 'on_time_or_early', min(order_id) FROM c WHERE delay_days <= 0
    UNION ALL SELECT 'slight_delay', min(order_id) FROM c WHERE delay_days BETWEEN 1 AND 3
    UNION ALL SELECT 'moderate_delay', min(order_id) FROM c WHERE delay_days BETWEEN 4 AND 7
    UNION ALL SELECT 'severe_delay', min(order_id) FROM c WHERE delay_days > 7
    UNION ALL SELECT 'delivered_missing_actual', min(order_id) FROM c WHERE order_status = 'delivered' AND a IS NULL
    UNION ALL SELECT 'undelivered_with_actual', min(order_id) FROM c WHERE order_status <> 'delivered' AND a IS NOT NULL
    UNION ALL SELECT 'actual_before_carrier', min(order_id) FROM c WHERE a < k
)
SELECT cases.case_name, cases.order_id, c.delay_days FROM cases LEFT JOIN c USING (order_id)

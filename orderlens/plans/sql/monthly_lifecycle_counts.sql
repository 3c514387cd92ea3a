WITH ev AS (
    SELECT 'p' AS e, date_trunc('month', order_purchase_timestamp) AS m FROM purchase_orders WHERE order_purchase_timestamp IS NOT NULL
    UNION ALL SELECT 'a', date_trunc('month', order_approved_at) FROM purchase_orders WHERE order_approved_at IS NOT NULL
    UNION ALL SELECT 'k', date_trunc('month', order_delivered_carrier_date) FROM purchase_orders WHERE order_delivered_carrier_date IS NOT NULL
    UNION ALL SELECT 'c', date_trunc('month', order_delivered_customer_date) FROM purchase_orders WHERE order_delivered_customer_date IS NOT NULL
    UNION ALL SELECT 'e', date_trunc('month', order_estimated_delivery_date) FROM purchase_orders WHERE order_estimated_delivery_date IS NOT NULL
),
span AS (SELECT min(m) AS lo, max(m) AS hi FROM ev),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM span)
SELECT strftime(months.m, '%Y-%m') AS month, coalesce(count_if(e = 'p'), 0) AS purchases, coalesce(count_if(e = 'a'), 0) AS approvals,
       coalesce(count_if(e = 'k'), 0) AS carrier_handoffs, coalesce(count_if(e = 'c'), 0) AS customer_deliveries,
       coalesce(count_if(e = 'e'), 0) AS estimated_deliveries
FROM months LEFT JOIN ev USING (m) GROUP BY months.m

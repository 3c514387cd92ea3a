WITH e AS (
    SELECT date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0 AS d,
           order_estimated_delivery_date AS est
    FROM purchase_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT 'le_0' AS band, count_if(d <= 0) AS orders FROM e
UNION ALL SELECT '0_to_1', count_if(d > 0 AND d <= 1) FROM e
UNION ALL SELECT '1_to_3', count_if(d > 1 AND d <= 3) FROM e
UNION ALL SELECT '3_to_7', count_if(d > 3 AND d <= 7) FROM e
UNION ALL SELECT 'gt_7', count_if(d > 7) FROM e
UNION ALL SELECT 'midnight_estimates', count_if(est = date_trunc('day', est)) FROM e

WITH v AS (SELECT DISTINCT order_id FROM order_reviews WHERE review_score BETWEEN 1 AND 5),
o AS (SELECT o.*, v.order_id IS NOT NULL AS hv FROM purchase_orders o LEFT JOIN v USING (order_id))
SELECT 'all_orders' AS step, 1 AS step_order, count(*) AS orders FROM o
UNION ALL SELECT 'delivered', 2, count_if(order_status = 'delivered') FROM o
UNION ALL SELECT 'has_actual', 3, count_if(order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) FROM o
UNION ALL SELECT 'has_estimated', 4, count_if(order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) FROM o
UNION ALL SELECT 'has_valid_review', 5, count_if(order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL AND hv) FROM o

SELECT 'purchase_orders.order_status' AS column_name, CAST(order_status AS VARCHAR) AS value, count(*) AS rows FROM purchase_orders GROUP BY order_status
UNION ALL SELECT 'order_reviews.review_score' AS column_name, CAST(review_score AS VARCHAR) AS value, count(*) AS rows FROM order_reviews GROUP BY review_score
UNION ALL SELECT 'order_payments.payment_type' AS column_name, CAST(payment_type AS VARCHAR) AS value, count(*) AS rows FROM order_payments GROUP BY payment_type
UNION ALL SELECT 'shoppers.customer_state' AS column_name, CAST(customer_state AS VARCHAR) AS value, count(*) AS rows FROM shoppers GROUP BY customer_state

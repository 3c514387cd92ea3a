WITH j AS (
    SELECT o.order_id, CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 'late' ELSE 'on_time' END AS delivery_status,
           datediff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days, r.review_score
    FROM purchase_orders o LEFT JOIN order_reviews r USING (order_id)
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT delivery_status, count(DISTINCT order_id) AS orders, round(avg(days), 2) AS avg_delivery_days,
       round(avg(review_score), 2) AS avg_review_score,
       round(100.0 * count_if(review_score <= 2) / nullif(count(review_score), 0), 2) AS low_score_pct
FROM j GROUP BY 1

WITH dlines AS (SELECT DISTINCT * FROM order_lines)
SELECT l.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       count(DISTINCT CASE WHEN o.order_status = 'delivered' THEN l.order_id END) AS delivered_orders,
       count(DISTINCT CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date > o.order_estimated_delivery_date THEN l.order_id END) AS late_orders,
       count(DISTINCT CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date > o.order_estimated_delivery_date THEN l.order_id END)
         / nullif(count(DISTINCT CASE WHEN o.order_status = 'delivered' THEN l.order_id END), 0) AS late_share
FROM dlines l JOIN purchase_orders o USING (order_id) GROUP BY 1, 2

WITH dlines AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.order_item_id, l.product_id, l.price, l.freight_value, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       s.customer_state, o.order_status
FROM dlines l JOIN purchase_orders o USING (order_id) JOIN shoppers s ON s.customer_id = o.customer_id
WHERE year(o.order_purchase_timestamp) = 2018 AND s.customer_state IN ('SP', 'RJ')

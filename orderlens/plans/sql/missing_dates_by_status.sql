SELECT order_status, count(*) AS orders, count_if(order_approved_at IS NULL) AS missing_approved,
       count_if(order_delivered_carrier_date IS NULL) AS missing_carrier, count_if(order_delivered_customer_date IS NULL) AS missing_customer_delivery
FROM purchase_orders GROUP BY 1

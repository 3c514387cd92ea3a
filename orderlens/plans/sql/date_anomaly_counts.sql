SELECT 'approved_before_purchase' AS rule, count_if(order_approved_at < order_purchase_timestamp) AS orders FROM purchase_orders
UNION ALL SELECT 'carrier_before_purchase' AS rule, count_if(order_delivered_carrier_date < order_purchase_timestamp) AS orders FROM purchase_orders
UNION ALL SELECT 'actual_before_purchase' AS rule, count_if(order_delivered_customer_date < order_purchase_timestamp) AS orders FROM purchase_orders
UNION ALL SELECT 'estimated_before_purchase' AS rule, count_if(order_estimated_delivery_date < order_purchase_timestamp) AS orders FROM purchase_orders
UNION ALL SELECT 'carrier_before_approved' AS rule, count_if(order_delivered_carrier_date < order_approved_at) AS orders FROM purchase_orders
UNION ALL SELECT 'actual_before_carrier' AS rule, count_if(order_delivered_customer_date < order_delivered_carrier_date) AS orders FROM purchase_orders
UNION ALL SELECT 'any_rule', count_if(coalesce(order_approved_at < order_purchase_timestamp, false) OR coalesce(order_delivered_carrier_date < order_purchase_timestamp, false) OR coalesce(order_delivered_customer_date < order_purchase_timestamp, false) OR coalesce(order_estimated_delivery_date < order_purchase_timestamp, false) OR coalesce(order_delivered_carrier_date < order_approved_at, false) OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)) FROM purchase_orders

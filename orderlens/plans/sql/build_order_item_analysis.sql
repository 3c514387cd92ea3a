WITH dlines AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
       CAST(l.price + l.freight_value AS DECIMAL(13,2)) AS item_total, p.product_category_name,
       c.product_category_name_english,
       CAST(CASE WHEN p.product_category_name IS NULL THEN 1 ELSE 0 END AS INTEGER) AS has_missing_category,
       CAST(CASE WHEN p.product_category_name IS NOT NULL AND c.product_category_name_english IS NULL THEN 1 ELSE 0 END AS INTEGER) AS has_untranslated_category,
       s.customer_unique_id, s.customer_state,
       CAST(CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_delivery_eligible,
       CAST(datediff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delay_days
FROM dlines l JOIN purchase_orders o USING (order_id) LEFT JOIN products p USING (product_id)
     LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
     LEFT JOIN shoppers s ON s.customer_id = o.customer_id

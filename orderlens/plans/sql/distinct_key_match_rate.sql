SELECT 'purchase_orders.customer_id' AS relationship, count(*) AS distinct_child_keys, count(k.pk) AS matched_keys, round(count(k.pk) / nullif(count(*), 0), 6) AS match_rate
FROM (SELECT DISTINCT customer_id AS ck FROM purchase_orders WHERE customer_id IS NOT NULL) x LEFT JOIN (SELECT DISTINCT customer_id AS pk FROM shoppers) k ON k.pk = x.ck
UNION ALL SELECT 'order_lines.order_id' AS relationship, count(*) AS distinct_child_keys, count(k.pk) AS matched_keys, round(count(k.pk) / nullif(count(*), 0), 6) AS match_rate
FROM (SELECT DISTINCT order_id AS ck FROM order_lines WHERE order_id IS NOT NULL) x LEFT JOIN (SELECT DISTINCT order_id AS pk FROM purchase_orders) k ON k.pk = x.ck
UNION ALL SELECT 'order_payments.order_id' AS relationship, count(*) AS distinct_child_keys, count(k.pk) AS matched_keys, round(count(k.pk) / nullif(count(*), 0), 6) AS match_rate
FROM (SELECT DISTINCT order_id AS ck FROM order_payments WHERE order_id IS NOT NULL) x LEFT JOIN (SELECT DISTINCT order_id AS pk FROM purchase_orders) k ON k.pk = x.ck
UNION ALL SELECT 'order_reviews.order_id' AS relationship, count(*) AS distinct_child_keys, count(k.pk) AS matched_keys, round(count(k.pk) / nullif(count(*), 0), 6) AS match_rate
FROM (SELECT DISTINCT order_id AS ck FROM order_reviews WHERE order_id IS NOT NULL) x LEFT JOIN (SELECT DISTINCT order_id AS pk FROM purchase_orders) k ON k.pk = x.ck
UNION ALL SELECT 'order_lines.product_id' AS relationship, count(*) AS distinct_child_keys, count(k.pk) AS matched_keys, round(count(k.pk) / nullif(count(*), 0), 6) AS match_rate
FROM (SELECT DISTINCT product_id AS ck FROM order_lines WHERE product_id IS NOT NULL) x LEFT JOIN (SELECT DISTINCT product_id AS pk FROM products) k ON k.pk = x.ck

SELECT 'purchase_orders.customer_id' AS relationship, count(*) AS child_rows, count(x.customer_id) AS non_null_keys, count(k.pk) AS matched_rows,
       count(*) - count(k.pk) AS unmatched_rows, count_if(x.customer_id IS NOT NULL AND k.pk IS NULL) AS orphan_rows,
       round(count_if(x.customer_id IS NOT NULL AND k.pk IS NULL) / nullif(count(*), 0), 6) AS orphan_rate
FROM purchase_orders x LEFT JOIN (SELECT DISTINCT customer_id AS pk FROM shoppers) k ON k.pk = x.customer_id
UNION ALL SELECT 'order_lines.order_id' AS relationship, count(*) AS child_rows, count(x.order_id) AS non_null_keys, count(k.pk) AS matched_rows,
       count(*) - count(k.pk) AS unmatched_rows, count_if(x.order_id IS NOT NULL AND k.pk IS NULL) AS orphan_rows,
       round(count_if(x.order_id IS NOT NULL AND k.pk IS NULL) / nullif(count(*), 0), 6) AS orphan_rate
FROM order_lines x LEFT JOIN (SELECT DISTINCT order_id AS pk FROM purchase_orders) k ON k.pk = x.order_id
UNION ALL SELECT 'order_payments.order_id' AS relationship, count(*) AS child_rows, count(x.order_id) AS non_null_keys, count(k.pk) AS matched_rows,
       count(*) - count(k.pk) AS unmatched_rows, count_if(x.order_id IS NOT NULL AND k.pk IS NULL) AS orphan_rows,
       round(count_if(x.order_id IS NOT NULL AND k.pk IS NULL) / nullif(count(*), 0), 6) AS orphan_rate
FROM order_payments x LEFT JOIN (SELECT DISTINCT order_id AS pk FROM purchase_orders) k ON k.pk = x.order_id
UNION ALL SELECT 'order_reviews.order_id' AS relationship, count(*) AS child_rows, count(x.order_id) AS non_null_keys, count(k.pk) AS matched_rows,
       count(*) - count(k.pk) AS unmatched_rows, count_if(x.order_id IS NOT NULL AND k.pk IS NULL) AS orphan_rows,
       round(count_if(x.order_id IS NOT NULL AND k.pk IS NULL) / nullif(count(*), 0), 6) AS orphan_rate
FROM order_reviews x LEFT JOIN (SELECT DISTINCT order_id AS pk FROM purchase_orders) k ON k.pk = x.order_id
UNION ALL SELECT 'order_lines.product_id' AS relationship, count(*) AS child_rows, count(x.product_id) AS non_null_keys, count(k.pk) AS matched_rows,
       count(*) - count(k.pk) AS unmatched_rows, count_if(x.product_id IS NOT NULL AND k.pk IS NULL) AS orphan_rows,
       round(count_if(x.product_id IS NOT NULL AND k.pk IS NULL) / nullif(count(*), 0), 6) AS orphan_rate
FROM order_lines x LEFT JOIN (SELECT DISTINCT product_id AS pk FROM products) k ON k.pk = x.product_id

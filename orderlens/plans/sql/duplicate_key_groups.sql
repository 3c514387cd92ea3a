SELECT 'purchase_orders:order_id' AS key_name, count_if(n > 1) AS duplicate_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT count(*) AS n FROM purchase_orders GROUP BY order_id)
UNION ALL SELECT 'shoppers:customer_id' AS key_name, count_if(n > 1) AS duplicate_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT count(*) AS n FROM shoppers GROUP BY customer_id)
UNION ALL SELECT 'products:product_id' AS key_name, count_if(n > 1) AS duplicate_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT count(*) AS n FROM products GROUP BY product_id)
UNION ALL SELECT 'order_lines:order_id,order_item_id' AS key_name, count_if(n > 1) AS duplicate_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT count(*) AS n FROM order_lines GROUP BY order_id,order_item_id)
UNION ALL SELECT 'order_payments:order_id,payment_sequential' AS key_name, count_if(n > 1) AS duplicate_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT count(*) AS n FROM order_payments GROUP BY order_id,payment_sequential)
UNION ALL SELECT 'order_reviews:review_id' AS key_name, count_if(n > 1) AS duplicate_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM (SELECT count(*) AS n FROM order_reviews GROUP BY review_id)

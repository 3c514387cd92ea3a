WITH i AS (
  SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS sellers, count(DISTINCT product_category_name) AS categories
  FROM (SELECT DISTINCT * FROM order_lines) LEFT JOIN products USING (product_id) GROUP BY order_id
), p AS (
  SELECT order_id, count(*) AS n, count(DISTINCT payment_type) AS types FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
), s AS (
  SELECT o.order_id, coalesce(i.n, 0) AS items, coalesce(p.n, 0) AS payments, sellers, categories, types
  FROM purchase_orders o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
)
SELECT 'single_item_single_payment' AS case_name, min(order_id) FILTER (items = 1 AND payments = 1) AS order_id FROM s
UNION ALL SELECT 'multiple_items', min(order_id) FILTER (items > 1) FROM s
UNION ALL SELECT 'multiple_sellers', min(order_id) FILTER (sellers > 1) FROM s
UNION ALL SELECT 'multiple_payment_records', min(order_id) FILTER (payments > 1) FROM s
UNION ALL SELECT 'multiple_payment_types', min(order_id) FILTER (types > 1) FROM s
UNION ALL SELECT 'multiple_categories', min(order_id) FILTER (categories > 1) FROM s
UNION ALL SELECT 'missing_payment', min(order_id) FILTER (payments = 0) FROM s
UNION ALL SELECT 'missing_item', min(order_id) FILTER (items = 0) FROM s

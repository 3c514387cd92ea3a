SELECT 'category_names' AS table_name, count(*) AS rows FROM category_names
UNION ALL SELECT 'shoppers' AS table_name, count(*) AS rows FROM shoppers
UNION ALL SELECT 'products' AS table_name, count(*) AS rows FROM products
UNION ALL SELECT 'purchase_orders' AS table_name, count(*) AS rows FROM purchase_orders
UNION ALL SELECT 'order_lines' AS table_name, count(*) AS rows FROM order_lines
UNION ALL SELECT 'order_payments' AS table_name, count(*) AS rows FROM order_payments
UNION ALL SELECT 'order_reviews' AS table_name, count(*) AS rows FROM order_reviews

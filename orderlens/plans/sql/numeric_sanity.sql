SELECT 'order_lines.price' AS column_name, count_if(price IS NULL) AS missing, count_if(price = 0) AS zero, count_if(price < 0) AS negative,
       count_if(price <= 0) AS non_positive, CAST(min(price) AS DOUBLE) AS min_value, CAST(max(price) AS DOUBLE) AS max_value FROM order_lines
UNION ALL SELECT 'order_lines.freight_value' AS column_name, count_if(freight_value IS NULL) AS missing, count_if(freight_value = 0) AS zero, count_if(freight_value < 0) AS negative,
       count_if(freight_value <= 0) AS non_positive, CAST(min(freight_value) AS DOUBLE) AS min_value, CAST(max(freight_value) AS DOUBLE) AS max_value FROM order_lines
UNION ALL SELECT 'order_payments.payment_value' AS column_name, count_if(payment_value IS NULL) AS missing, count_if(payment_value = 0) AS zero, count_if(payment_value < 0) AS negative,
       count_if(payment_value <= 0) AS non_positive, CAST(min(payment_value) AS DOUBLE) AS min_value, CAST(max(payment_value) AS DOUBLE) AS max_value FROM order_payments
UNION ALL SELECT 'order_payments.payment_installments' AS column_name, count_if(payment_installments IS NULL) AS missing, count_if(payment_installments = 0) AS zero, count_if(payment_installments < 0) AS negative,
       count_if(payment_installments <= 0) AS non_positive, CAST(min(payment_installments) AS DOUBLE) AS min_value, CAST(max(payment_installments) AS DOUBLE) AS max_value FROM order_payments
UNION ALL SELECT 'products.product_weight_g' AS column_name, count_if(product_weight_g IS NULL) AS missing, count_if(product_weight_g = 0) AS zero, count_if(product_weight_g < 0) AS negative,
       count_if(product_weight_g <= 0) AS non_positive, CAST(min(product_weight_g) AS DOUBLE) AS min_value, CAST(max(product_weight_g) AS DOUBLE) AS max_value FROM products
UNION ALL SELECT 'products.product_length_cm' AS column_name, count_if(product_length_cm IS NULL) AS missing, count_if(product_length_cm = 0) AS zero, count_if(product_length_cm < 0) AS negative,
       count_if(product_length_cm <= 0) AS non_positive, CAST(min(product_length_cm) AS DOUBLE) AS min_value, CAST(max(product_length_cm) AS DOUBLE) AS max_value FROM products
UNION ALL SELECT 'products.product_height_cm' AS column_name, count_if(product_height_cm IS NULL) AS missing, count_if(product_height_cm = 0) AS zero, count_if(product_height_cm < 0) AS negative,
       count_if(product_height_cm <= 0) AS non_positive, CAST(min(product_height_cm) AS DOUBLE) AS min_value, CAST(max(product_height_cm) AS DOUBLE) AS max_value FROM products
UNION ALL SELECT 'products.product_width_cm' AS column_name, count_if(product_width_cm IS NULL) AS missing, count_if(product_width_cm = 0) AS zero, count_if(product_width_cm < 0) AS negative,
       count_if(product_width_cm <= 0) AS non_positive, CAST(min(product_width_cm) AS DOUBLE) AS min_value, CAST(max(product_width_cm) AS DOUBLE) AS max_value FROM products

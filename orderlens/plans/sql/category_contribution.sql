WITH dlines AS (SELECT DISTINCT * FROM order_lines),
j AS (
    SELECT l.order_id, l.price + l.freight_value AS v, coalesce(c.product_category_name_english, 'unknown') AS category, r.review_score
    FROM dlines l JOIN purchase_orders o USING (order_id) LEFT JOIN products p USING (product_id)
         LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
         LEFT JOIN order_reviews r ON r.order_id = l.order_id
    WHERE o.order_status = 'delivered'
)
SELECT category, count(DISTINCT order_id) AS orders, CAST(round(sum(v), 2) AS DECIMAL(24,2)) AS gmv,
       round(avg(CAST(v AS DOUBLE)), 2) AS avg_item_value, round(avg(review_score), 2) AS avg_review_score
FROM j GROUP BY 1

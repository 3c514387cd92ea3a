WITH dlines AS (SELECT DISTINCT * FROM order_lines)
SELECT c.product_category_name_english AS category_english, CAST(sum(l.price) + sum(l.freight_value) AS DECIMAL(24,2)) AS item_gmv, count(*) AS lines
FROM dlines l LEFT JOIN products p USING (product_id) LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
GROUP BY 1

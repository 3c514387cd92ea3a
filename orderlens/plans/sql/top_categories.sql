WITH dlines AS (SELECT DISTINCT * FROM order_lines),
g AS (
    SELECT c.product_category_name_english AS category_english, sum(l.price) + sum(l.freight_value) AS item_gmv
    FROM dlines l JOIN products p USING (product_id) JOIN category_names c ON c.product_category_name = p.product_category_name
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY item_gmv DESC, category_english) AS INTEGER) AS rank, category_english,
       CAST(item_gmv AS DECIMAL(24,2)) AS item_gmv
FROM g ORDER BY item_gmv DESC, category_english LIMIT 10

WITH dlines AS (SELECT DISTINCT * FROM order_lines)
SELECT l.order_id, count(*) AS item_count, count(DISTINCT l.product_id) AS distinct_products, count(DISTINCT l.seller_id) AS distinct_sellers,
       count(DISTINCT p.product_category_name) AS distinct_categories,
       CAST(CASE WHEN count(DISTINCT l.seller_id) > 1 THEN 1 ELSE 0 END AS INTEGER) AS has_multiple_sellers,
       CAST(sum(l.price) AS DECIMAL(22,2)) AS price_sum, CAST(sum(l.freight_value) AS DECIMAL(22,2)) AS freight_sum,
       min(l.price) AS min_price, max(l.price) AS max_price, avg(CAST(l.price AS DOUBLE)) AS mean_price,
       CASE WHEN count(DISTINCT p.product_category_name) = 1 THEN min(p.product_category_name) END AS single_category,
       CAST(max(CASE WHEN p.product_category_name IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS any_missing_category,
       CAST(max(CASE WHEN p.product_category_name IS NOT NULL AND c.product_category_name_english IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS any_untranslated
FROM dlines l LEFT JOIN products p USING (product_id) LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
GROUP BY 1

WITH p AS (
    SELECT p.product_id, p.product_category_name AS category, c.product_category_name IS NOT NULL AS tr
    FROM products p LEFT JOIN (SELECT DISTINCT product_category_name FROM category_names) c USING (product_category_name)
    WHERE p.product_category_name IS NOT NULL
),
l AS (SELECT product_id, count(*) AS n FROM order_lines GROUP BY 1),
per AS (SELECT category, any_value(tr) AS tr, count(*) AS products, coalesce(sum(l.n), 0) AS lines FROM p LEFT JOIN l USING (product_id) GROUP BY 1)
SELECT category, NULL::BIGINT AS source_categories, NULL::BIGINT AS translated_categories, products, CAST(lines AS BIGINT) AS lines FROM per WHERE NOT tr
UNION ALL
SELECT NULL, count(*), count_if(tr), coalesce(sum(CASE WHEN NOT tr THEN products END), 0), CAST(coalesce(sum(CASE WHEN NOT tr THEN lines END), 0) AS BIGINT) FROM per

WITH dlines AS (SELECT DISTINCT * FROM order_lines), dpays AS (SELECT DISTINCT * FROM order_payments),
bytype AS (SELECT order_id, payment_type, sum(payment_value) AS v FROM dpays GROUP BY 1, 2),
prim AS (
    SELECT order_id, payment_type AS primary_payment_type, v AS primary_type_value,
           count(*) OVER (PARTITION BY order_id) AS payment_types,
           row_number() OVER (PARTITION BY order_id ORDER BY v DESC, payment_type ASC) AS rn
    FROM bytype
),
g AS (SELECT order_id, sum(price + freight_value) AS gmv FROM dlines GROUP BY 1)
SELECT p.primary_payment_type, count(*) AS orders, CAST(sum(g.gmv) AS DECIMAL(24,2)) AS gmv
FROM purchase_orders o JOIN g USING (order_id) LEFT JOIN (SELECT * FROM prim WHERE rn = 1) p USING (order_id)
WHERE o.order_status = 'delivered'
GROUP BY 1

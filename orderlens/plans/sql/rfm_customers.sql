WITH dlines AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT order_id, sum(price + freight_value) AS gmv FROM dlines GROUP BY 1),
d AS (SELECT o.order_id, o.order_purchase_timestamp, s.customer_unique_id FROM purchase_orders o JOIN shoppers s ON s.customer_id = o.customer_id WHERE o.order_status = 'delivered'),
anchor AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) + 1 AS a FROM purchase_orders WHERE order_status = 'delivered'),
rfm AS (
    SELECT d.customer_unique_id, CAST(datediff('day', max(CAST(d.order_purchase_timestamp AS DATE)), any_value(anchor.a)) AS INTEGER) AS recency_days,
           count(DISTINCT d.order_id) AS frequency, CAST(coalesce(sum(g.gmv), 0) AS DECIMAL(22,2)) AS monetary
    FROM d LEFT JOIN g USING (order_id) CROSS JOIN anchor GROUP BY 1
)
SELECT * FROM rfm

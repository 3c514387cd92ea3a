WITH dlines AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT order_id, sum(price + freight_value) AS gmv FROM dlines GROUP BY 1),
m AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start, count(*) AS orders, sum(g.gmv) AS gmv
    FROM purchase_orders o JOIN g USING (order_id) WHERE o.order_status = 'delivered' GROUP BY 1
)
SELECT month_start, orders, CAST(gmv AS DECIMAL(24,2)) AS gmv, round(CAST(gmv AS DOUBLE) / orders, 2) AS avg_order_value,
       round(100.0 * CAST(gmv - lag(gmv) OVER (ORDER BY month_start) AS DOUBLE) / CAST(lag(gmv) OVER (ORDER BY month_start) AS DOUBLE), 2) AS growth_pct
FROM m

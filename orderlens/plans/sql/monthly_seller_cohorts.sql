WITH sales AS (
    SELECT seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS month, price + freight_value AS gmv
    FROM (SELECT DISTINCT * FROM order_lines) JOIN purchase_orders USING (order_id) WHERE order_status = 'delivered'
),
first AS (SELECT seller_id, min(month) AS cohort FROM sales GROUP BY seller_id),
cells AS (SELECT cohort, month, count(DISTINCT seller_id) AS active, sum(gmv) AS gmv FROM sales JOIN first USING (seller_id) GROUP BY cohort, month),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM sales), (SELECT max(month) FROM sales), INTERVAL 1 MONTH))::DATE AS month)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, strftime(m.month, '%Y-%m') AS sale_month, datediff('month', c.cohort, m.month)::INT AS months_since_first,
       c.active AS cohort_sellers, coalesce(s.active, 0) AS active_sellers, coalesce(s.gmv, 0)::DECIMAL(24, 2) AS gmv,
       coalesce(s.gmv, 0)::DOUBLE / nullif(c.gmv, 0)::DOUBLE AS gmv_retention
FROM cells c JOIN months m ON m.month >= c.cohort LEFT JOIN cells s ON s.cohort = c.cohort AND s.month = m.month
WHERE c.month = c.cohort

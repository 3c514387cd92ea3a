WITH dlines AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT order_id, sum(price + freight_value) AS gmv FROM dlines GROUP BY 1),
m AS (
    SELECT s.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase, count(DISTINCT o.order_id) AS frequency,
           CAST(sum(g.gmv) AS DECIMAL(24,2)) AS monetary
    FROM purchase_orders o JOIN shoppers s ON s.customer_id = o.customer_id JOIN g USING (order_id)
    WHERE o.order_status = 'delivered' GROUP BY 1
),
q AS (
    SELECT *, CAST(ntile(5) OVER (ORDER BY last_purchase DESC, customer_unique_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score
    FROM m
)
SELECT customer_unique_id, last_purchase, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champion'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'loyal'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk' ELSE 'other' END AS segment
FROM q

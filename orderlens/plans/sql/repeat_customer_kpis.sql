WITH d AS (
    SELECT s.customer_state, s.customer_unique_id, count(DISTINCT o.order_id) AS n
    FROM purchase_orders o JOIN shoppers s ON s.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' GROUP BY 1, 2
)
SELECT customer_state, count(*) AS delivered_customers, count_if(n >= 2) AS repeat_customers,
       count_if(n >= 2) / count(*) AS repeat_rate
FROM d GROUP BY 1

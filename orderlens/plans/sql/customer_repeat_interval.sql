WITH p AS (
  SELECT customer_unique_id, customer_state, date_diff('day', lag(CAST(order_purchase_timestamp AS DATE)) OVER w, CAST(order_purchase_timestamp AS DATE)) AS days
  FROM purchase_orders JOIN shoppers USING (customer_id) WHERE order_status = 'delivered'
  WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
)
SELECT customer_state, count(*) AS intervals, count(DISTINCT customer_unique_id) AS persons, avg(days) AS mean_days,
  quantile_cont(days, 0.25) AS q25, quantile_cont(days, 0.5) AS q50, quantile_cont(days, 0.75) AS q75, quantile_cont(days, 0.9) AS q90
FROM p WHERE days IS NOT NULL GROUP BY customer_state

SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       count(DISTINCT CAST(order_purchase_timestamp AS DATE)) AS active_days
FROM purchase_orders GROUP BY 1

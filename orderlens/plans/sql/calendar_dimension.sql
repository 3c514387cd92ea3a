WITH d AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(*) AS orders FROM purchase_orders GROUP BY 1
),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT days.day, CAST(year(days.day) AS INTEGER) AS year, CAST(month(days.day) AS INTEGER) AS month,
       strftime(days.day, '%Y-%m') AS year_month, coalesce(d.orders, 0) AS orders
FROM days LEFT JOIN d USING (day)

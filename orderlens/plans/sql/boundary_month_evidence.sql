WITH m AS (
    SELECT date_trunc('month', order_purchase_timestamp) AS ms, count(*) AS orders,
           count(DISTINCT CAST(order_purchase_timestamp AS DATE)) AS active_days
    FROM purchase_orders GROUP BY 1
)
SELECT strftime(m.ms, '%Y-%m') AS purchase_month, m.orders, m.active_days,
       CAST(day(last_day(m.ms)) AS INTEGER) AS calendar_days,
       round(m.orders / m.active_days, 4) AS orders_per_active_day,
       round(m.orders / day(last_day(m.ms)), 4) AS orders_per_calendar_day,
       coalesce(p.orders, 0) AS prev_month_orders, coalesce(n.orders, 0) AS next_month_orders,
       strftime(m.ms, '%Y-%m') IN ('2016-09', '2016-12', '2018-09', '2018-10') AS is_boundary_month
FROM m LEFT JOIN m p ON p.ms = m.ms - INTERVAL 1 MONTH LEFT JOIN m n ON n.ms = m.ms + INTERVAL 1 MONTH

WITH ranked AS (
    SELECT order_id, review_row_id, review_id, review_score, review_answer_timestamp, review_creation_date,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                                       review_id DESC NULLS LAST, review_row_id DESC NULLS LAST) AS rn
    FROM order_reviews WHERE review_score BETWEEN 1 AND 5
),
sel AS (SELECT order_id, review_score AS score FROM ranked WHERE rn = 1),
base AS (
    SELECT o.*,
           datediff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delay_days,
           coalesce(order_status = 'delivered', false) AND order_delivered_customer_date IS NOT NULL
               AND order_estimated_delivery_date IS NOT NULL AS elig,
           (coalesce(order_approved_at < order_purchase_timestamp, false)
            OR coalesce(order_delivered_carrier_date < order_purchase_timestamp, false)
            OR coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
            OR coalesce(order_estimated_delivery_date < order_purchase_timestamp, false)
            OR coalesce(order_delivered_carrier_date < order_approved_at, false)
            OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)) AS anomaly,
           strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month
    FROM purchase_orders o
),
clean AS (
    SELECT b.*, s.score, b.elig AND s.score IS NOT NULL AS relig,
           CASE WHEN delay_days IS NULL THEN 'not_applicable' WHEN delay_days <= 0 THEN 'on_time_or_early'
                WHEN delay_days <= 3 THEN 'slight_delay' WHEN delay_days <= 7 THEN 'moderate_delay'
                ELSE 'severe_delay' END AS delay_category
    FROM base b LEFT JOIN sel s USING (order_id)
),
m AS (
    SELECT purchase_month, purchase_month IN ('2016-09', '2016-12', '2018-09', '2018-10') AS is_boundary_month,
           count(*) AS eligible_orders, round(count_if(delay_days > 0) / count(*), 4) AS delayed_rate,
           count_if(relig) AS review_orders, round(avg(CASE WHEN relig THEN score END), 4) AS mean_score,
           round(count_if(relig AND score <= 2) / nullif(count_if(relig), 0), 4) AS low_rate
    FROM clean WHERE elig GROUP BY purchase_month
),
p AS (
    SELECT a.purchase_month, max(b.purchase_month) AS prev_month
    FROM m a LEFT JOIN m b ON b.purchase_month < a.purchase_month AND NOT b.is_boundary_month
    GROUP BY a.purchase_month
)
SELECT m.*, CASE WHEN m.is_boundary_month THEN NULL
                 ELSE round(m.eligible_orders / pm.eligible_orders - 1, 4) END AS orders_change
FROM m JOIN p USING (purchase_month) LEFT JOIN m pm ON pm.purchase_month = p.prev_month

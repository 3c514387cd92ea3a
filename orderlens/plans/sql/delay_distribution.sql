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
g AS (SELECT delay_category, count(*) AS orders FROM clean WHERE elig GROUP BY delay_category)
SELECT delay_category,
       CAST(CASE delay_category WHEN 'on_time_or_early' THEN 1 WHEN 'slight_delay' THEN 2 WHEN 'moderate_delay' THEN 3 ELSE 4 END AS INTEGER) AS severity_rank,
       orders, CAST(sum(orders) OVER () AS BIGINT) AS denominator, round(orders / sum(orders) OVER (), 4) AS share
FROM g

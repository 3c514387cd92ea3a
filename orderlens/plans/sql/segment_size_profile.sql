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
re AS (SELECT order_id, customer_id FROM clean WHERE relig),
sizes AS (
    SELECT 'seller' AS dimension, l.seller_id AS v, count(DISTINCT re.order_id) AS n FROM re JOIN order_lines l USING (order_id) GROUP BY 2
    UNION ALL
    SELECT 'category', p.product_category_name, count(DISTINCT re.order_id) FROM re JOIN order_lines l USING (order_id) JOIN products p USING (product_id)
    WHERE p.product_category_name IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'state', s.customer_state, count(DISTINCT re.order_id) FROM re JOIN shoppers s USING (customer_id) WHERE s.customer_state IS NOT NULL GROUP BY 2
)
SELECT dimension, count(*) AS groups, count_if(n >= 10) AS groups_10, count_if(n >= 20) AS groups_20, count_if(n >= 30) AS groups_30,
       count_if(n >= 50) AS groups_50, quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75,
       quantile_cont(n, 0.9) AS q90
FROM sizes GROUP BY 1

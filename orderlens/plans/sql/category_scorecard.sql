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
members AS (SELECT DISTINCT c.order_id, c.elig, c.delay_days, c.relig, c.score,
           coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category
    FROM clean c JOIN order_lines l USING (order_id) LEFT JOIN products p USING (product_id)
         LEFT JOIN category_names t ON t.product_category_name = p.product_category_name),
overall AS (SELECT avg(score) AS om FROM clean WHERE relig),
g AS (
    SELECT category, count_if(elig) AS orders,
           round(count_if(elig AND delay_days > 0) / nullif(count_if(elig), 0), 4) AS delayed_rate,
           round(avg(CASE WHEN elig THEN delay_days END), 4) AS mean_delay_days,
           count_if(relig) AS review_orders, avg(CASE WHEN relig THEN score END) AS m,
           round(count_if(relig AND score <= 2) / nullif(count_if(relig), 0), 4) AS low_rate
    FROM members GROUP BY 1
),
r AS (SELECT *, round(m, 4) AS mean_score, round(m - (SELECT om FROM overall), 4) AS score_gap FROM g)
SELECT category, orders, delayed_rate, mean_delay_days, review_orders, mean_score, low_rate, score_gap,
       CAST(CASE WHEN review_orders >= 30 AND mean_score IS NOT NULL
                 THEN 1 + (SELECT count(*) FROM r r2 WHERE r2.review_orders >= 30 AND r2.mean_score > r.mean_score) END AS INTEGER) AS score_rank
FROM r

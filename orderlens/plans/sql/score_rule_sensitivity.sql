WITH ranked AS (
    SELECT order_id, review_score, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
               review_creation_date DESC NULLS LAST, review_id DESC NULLS LAST, review_row_id DESC NULLS LAST) AS rn,
           min(review_score) OVER (PARTITION BY order_id) AS mn
    FROM order_reviews WHERE review_score BETWEEN 1 AND 5
),
s AS (SELECT order_id, review_score AS latest, mn AS minimum FROM ranked WHERE rn = 1),
e AS (
    SELECT s.*, CASE WHEN d <= 0 THEN 'on_time_or_early' WHEN d <= 3 THEN 'slight_delay' WHEN d <= 7 THEN 'moderate_delay' ELSE 'severe_delay' END AS band
    FROM (SELECT order_id, datediff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS d
          FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) o
    JOIN s USING (order_id)
),
x AS (
    SELECT 'latest' AS score_rule, band, latest AS score FROM e UNION ALL SELECT 'minimum', band, minimum FROM e
    UNION ALL SELECT 'latest', 'all', latest FROM e UNION ALL SELECT 'minimum', 'all', minimum FROM e
)
SELECT score_rule, band, count(*) AS orders, round(avg(score), 4) AS mean_score, round(count_if(score <= 2) / count(*), 4) AS low_rate,
       round(count_if(score >= 4) / count(*), 4) AS high_rate
FROM x GROUP BY 1, 2

WITH ranked AS (
    SELECT order_id, review_row_id, review_id, review_score, review_answer_timestamp, review_creation_date,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                                       review_id DESC NULLS LAST, review_row_id DESC NULLS LAST) AS rn
    FROM order_reviews WHERE review_score BETWEEN 1 AND 5
),
sel AS (SELECT order_id, review_score AS score FROM ranked WHERE rn = 1)
SELECT CAST(floor(date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400.0) AS BIGINT) AS delivery_days,
       CAST(s.score AS INTEGER) AS review_score, count(*) AS orders
FROM purchase_orders o JOIN sel s USING (order_id)
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2

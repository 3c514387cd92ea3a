WITH chosen AS (
    SELECT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                                        review_id DESC NULLS LAST, review_row_id DESC NULLS LAST) = 1
),
lowest AS (SELECT order_id, min(review_score) AS minimum FROM order_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY order_id),
orders AS (
    SELECT order_id, customer_id, review_score AS latest, minimum FROM purchase_orders JOIN chosen USING (order_id) JOIN lowest USING (order_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
members AS (
    SELECT 'state' AS dimension, customer_state AS segment, latest, minimum FROM orders LEFT JOIN shoppers USING (customer_id)
    UNION ALL SELECT 'seller', seller_id, latest, minimum FROM orders JOIN (SELECT DISTINCT order_id, seller_id FROM order_lines) USING (order_id)
    UNION ALL SELECT 'category', category, latest, minimum FROM orders JOIN (
        SELECT DISTINCT order_id, coalesce(product_category_name_english, product_category_name, 'unknown') AS category
        FROM order_lines LEFT JOIN products USING (product_id) LEFT JOIN category_names USING (product_category_name)) USING (order_id)
),
means AS (
    SELECT dimension, segment, count(*) AS review_orders, avg(latest) AS latest_mean, avg(minimum) AS minimum_mean, count(*) >= 30 AS large
    FROM members GROUP BY dimension, segment
),
ranks AS (
    SELECT *, CASE WHEN large THEN rank() OVER (PARTITION BY dimension, large ORDER BY latest_mean DESC) END AS latest_rank,
           CASE WHEN large THEN rank() OVER (PARTITION BY dimension, large ORDER BY minimum_mean DESC) END AS minimum_rank
    FROM means
)
SELECT dimension, segment, review_orders, latest_mean, minimum_mean, latest_rank, minimum_rank, minimum_rank - latest_rank AS rank_change FROM ranks

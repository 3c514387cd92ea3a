WITH o AS (
    SELECT o.order_id, o.order_status, o.order_delivered_customer_date IS NULL AS ma,
           o.order_id IN (SELECT order_id FROM order_reviews) AS rev,
           o.order_id IN (SELECT order_id FROM order_reviews WHERE review_score BETWEEN 1 AND 5) AS val,
           o.order_id IN (SELECT order_id FROM order_lines) AS li,
           o.order_id IN (SELECT order_id FROM order_payments) AS pa
    FROM purchase_orders o
)
SELECT order_status, count(*) AS orders, round(count(*) / (SELECT count(*) FROM purchase_orders), 4) AS share_of_orders,
       count_if(ma) AS missing_actual, count_if(NOT rev) AS unreviewed, count_if(val) AS validly_scored,
       count_if(li) AS with_lines, count_if(pa) AS with_payments
FROM o GROUP BY ROLLUP (order_status)

WITH dlines AS (SELECT DISTINCT * FROM order_lines), dpays AS (SELECT DISTINCT * FROM order_payments),
items AS (SELECT order_id, count(*) AS item_count, count(DISTINCT product_id) AS product_count, sum(price) AS price_total, sum(freight_value) AS freight_total FROM dlines GROUP BY 1),
pay AS (SELECT order_id, sum(payment_value) AS payment_total, count(*) AS payment_count, max(payment_installments) AS max_installments FROM dpays GROUP BY 1),
rev AS (SELECT order_id, avg(review_score) AS review_score_mean, count(*) AS review_count FROM order_reviews GROUP BY 1),
fact AS (
    SELECT o.order_id, s.customer_unique_id, s.customer_state, o.order_status, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
           i.item_count, i.product_count, CAST(i.price_total AS DECIMAL(22,2)) AS price_total, CAST(i.freight_total AS DECIMAL(22,2)) AS freight_total,
           CAST(i.price_total + i.freight_total AS DECIMAL(22,2)) AS gmv, CAST(p.payment_total AS DECIMAL(22,2)) AS payment_total,
           p.payment_count, p.max_installments, r.review_score_mean, r.review_count,
           o.order_status = 'delivered' AS is_delivered,
           CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
                THEN date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400.0 END AS delivery_days,
           CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
                THEN o.order_delivered_customer_date > o.order_estimated_delivery_date END AS is_late
    FROM purchase_orders o LEFT JOIN shoppers s ON s.customer_id = o.customer_id LEFT JOIN items i USING (order_id)
         LEFT JOIN pay p USING (order_id) LEFT JOIN rev r USING (order_id)
)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value, p.product_category_name,
       c.product_category_name_english AS product_category_english, p.product_weight_g, f.order_status, f.purchase_month,
       f.is_delivered, f.is_late, f.review_score_mean
FROM dlines l LEFT JOIN products p USING (product_id) LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
     LEFT JOIN fact f USING (order_id)

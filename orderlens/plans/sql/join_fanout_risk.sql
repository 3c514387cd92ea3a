WITH c AS (
    SELECT o.order_id, coalesce(i.n, 0) AS i, coalesce(p.n, 0) AS p, coalesce(r.n, 0) AS r
    FROM purchase_orders o
    LEFT JOIN (SELECT order_id, count(*) AS n FROM order_lines GROUP BY 1) i USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS n FROM order_payments GROUP BY 1) p USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS n FROM order_reviews GROUP BY 1) r USING (order_id)
)
SELECT count_if(i = 1) AS orders_one_line, count_if(i > 1) AS orders_many_lines, count_if(p = 1) AS orders_one_payment,
       count_if(p > 1) AS orders_many_payments, count_if(r = 1) AS orders_one_review, count_if(r > 1) AS orders_many_reviews,
       count_if(i > 1 AND p > 1) AS orders_many_lines_and_payments, CAST(coalesce(sum(i * p * r), 0) AS BIGINT) AS predicted_join_rows
FROM c

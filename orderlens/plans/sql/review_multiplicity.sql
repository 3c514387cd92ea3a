WITH p AS (SELECT order_id, count(*) AS n, count(DISTINCT review_score) AS s FROM order_reviews GROUP BY 1)
SELECT count(*) AS reviewed_orders, count_if(n > 1) AS orders_with_multiple_reviews, count_if(s > 1) AS orders_with_conflicting_scores,
       coalesce(max(n), 0) AS max_reviews_per_order FROM p

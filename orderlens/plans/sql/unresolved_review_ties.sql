SELECT order_id, review_answer_timestamp, review_creation_date, review_id, count(*) AS review_rows,
       count(DISTINCT review_score) AS distinct_scores
FROM order_reviews WHERE review_score BETWEEN 1 AND 5
GROUP BY order_id, review_answer_timestamp, review_creation_date, review_id
HAVING count(DISTINCT review_score) > 1

SELECT count(*) AS review_rows, count_if(review_score IS NULL) AS missing_scores,
       count_if(review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) AS invalid_scores,
       count(*) - count(DISTINCT review_id) AS repeated_review_id_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message,
                                                    review_creation_date, review_answer_timestamp FROM order_reviews)) AS duplicate_rows
FROM order_reviews

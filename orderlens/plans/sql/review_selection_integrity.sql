WITH sel AS (
    SELECT order_id, review_row_id, review_score FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
               review_creation_date DESC NULLS LAST, review_id DESC NULLS LAST, review_row_id DESC NULLS LAST) AS rn
        FROM order_reviews WHERE review_score BETWEEN 1 AND 5) WHERE rn = 1
)
SELECT (SELECT count(*) FROM sel) AS selected_rows,
       (SELECT count(*) FROM (SELECT order_id FROM sel GROUP BY 1 HAVING count(*) > 1)) AS orders_selected_twice,
       (SELECT count(*) FROM sel s WHERE NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = s.order_id AND r.review_row_id = s.review_row_id AND r.review_score = s.review_score)) AS selections_missing_from_raw,
       (SELECT count_if(review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) FROM sel) AS invalid_selected_scores,
       (SELECT count(DISTINCT order_id) FROM order_reviews WHERE review_score BETWEEN 1 AND 5) AS orders_with_valid_review,
       (SELECT count(DISTINCT order_id) FROM sel) = (SELECT count(DISTINCT order_id) FROM order_reviews WHERE review_score BETWEEN 1 AND 5) AS coverage_matches

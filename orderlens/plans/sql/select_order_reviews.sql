WITH v AS (SELECT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5),
cnt AS (SELECT order_id, count(*) AS review_record_count, count(*) FILTER (WHERE review_score BETWEEN 1 AND 5) AS valid_review_count FROM order_reviews GROUP BY 1),
r AS (
    SELECT v.*, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
               review_creation_date DESC NULLS LAST, review_id DESC NULLS LAST, review_row_id DESC NULLS LAST) AS rn,
           min(review_score) OVER (PARTITION BY order_id) AS min_valid_score,
           max(review_score) OVER (PARTITION BY order_id) AS max_valid_score
    FROM v
),
top AS (SELECT * FROM r WHERE rn = 1),
ties AS (
    SELECT t.order_id,
           count_if(v.review_answer_timestamp = t.review_answer_timestamp) AS same_answer,
           count_if(v.review_answer_timestamp IS NOT DISTINCT FROM t.review_answer_timestamp
                    AND v.review_creation_date IS NOT DISTINCT FROM t.review_creation_date) AS same_both
    FROM top t JOIN v USING (order_id) GROUP BY t.order_id
)
SELECT t.order_id, t.review_row_id, t.review_id, CAST(t.review_score AS INTEGER) AS review_score,
       CASE WHEN c.review_record_count = 1 THEN 'single_review'
            WHEN t.review_answer_timestamp IS NOT NULL AND ties.same_answer = 1 THEN 'latest_answer_timestamp'
            WHEN ties.same_both = 1 THEN 'latest_creation_date'
            ELSE 'review_id_tiebreaker' END AS selection_basis,
       c.review_record_count, c.valid_review_count, CAST(t.min_valid_score AS INTEGER) AS min_valid_score,
       CAST(CASE WHEN t.min_valid_score <> t.max_valid_score THEN 1 ELSE 0 END AS INTEGER) AS has_conflicting_scores
FROM top t JOIN cnt c USING (order_id) JOIN ties USING (order_id)

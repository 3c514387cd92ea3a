WITH v AS (SELECT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5),
agg AS (
    SELECT order_id, count(*) AS total_reviews, count(*) FILTER (WHERE review_score BETWEEN 1 AND 5) AS valid_reviews,
           count(*) - count(*) FILTER (WHERE review_score BETWEEN 1 AND 5) AS invalid_reviews,
           CASE WHEN count(*) FILTER (WHERE review_score BETWEEN 1 AND 5) > 0
                THEN count(DISTINCT CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END) END AS distinct_valid_scores,
           CAST(min(CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END) AS INTEGER) AS min_valid_score,
           CAST(max(CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END) AS INTEGER) AS max_valid_score,
           CAST(max(CASE WHEN review_answer_timestamp IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS has_missing_answer_time
    FROM order_reviews GROUP BY 1
),
r AS (
    SELECT v.*, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
               review_creation_date DESC NULLS LAST, review_id DESC NULLS LAST, review_row_id DESC NULLS LAST) AS rn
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
SELECT a.order_id, a.total_reviews, a.valid_reviews, a.invalid_reviews, a.distinct_valid_scores, a.min_valid_score, a.max_valid_score,
       CAST(t.review_score AS INTEGER) AS latest_score,
       CASE WHEN t.review_score <= 2 THEN 'low' WHEN t.review_score = 3 THEN 'neutral' WHEN t.review_score >= 4 THEN 'high' END AS latest_band,
       CASE WHEN a.min_valid_score <= 2 THEN 'low' WHEN a.min_valid_score = 3 THEN 'neutral' WHEN a.min_valid_score >= 4 THEN 'high' END AS min_band,
       CASE WHEN a.valid_reviews = 0 THEN 'no_valid_score'
            WHEN a.total_reviews = 1 THEN 'single_review'
            WHEN t.review_answer_timestamp IS NOT NULL AND ties.same_answer = 1 THEN 'latest_answer_timestamp'
            WHEN ties.same_both = 1 THEN 'latest_creation_date'
            ELSE 'review_id_tiebreaker' END AS selection_basis,
       a.has_missing_answer_time
FROM agg a LEFT JOIN top t USING (order_id) LEFT JOIN ties USING (order_id)

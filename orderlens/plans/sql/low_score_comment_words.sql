WITH chosen AS (
    SELECT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                                        review_id DESC NULLS LAST, review_row_id DESC NULLS LAST) = 1
),
comments AS (
    SELECT review_score <= 2 AS low, list_distinct(
        regexp_extract_all(lower(coalesce(review_comment_title, '')), '[\p{L}\p{M}\p{Nd}]+')
        || regexp_extract_all(lower(coalesce(review_comment_message, '')), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM chosen WHERE review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL
)
SELECT word, count(*) AS comments, count_if(low) AS low_comments, count_if(low) / count(*) AS low_share,
       count_if(low) / count(*) / nullif((SELECT avg(low::INT) FROM comments), 0) AS lift
FROM (SELECT low, unnest(words) AS word FROM comments) GROUP BY word

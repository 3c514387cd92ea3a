WITH ranked AS (
    SELECT order_id, review_row_id, review_id, review_score, review_answer_timestamp, review_creation_date,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                                       review_id DESC NULLS LAST, review_row_id DESC NULLS LAST) AS rn
    FROM order_reviews WHERE review_score BETWEEN 1 AND 5
),
sel AS (SELECT order_id, review_score AS score FROM ranked WHERE rn = 1),
base AS (
    SELECT o.*,
           datediff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delay_days,
           coalesce(order_status = 'delivered', false) AND order_delivered_customer_date IS NOT NULL
               AND order_estimated_delivery_date IS NOT NULL AS elig,
           (coalesce(order_approved_at < order_purchase_timestamp, false)
            OR coalesce(order_delivered_carrier_date < order_purchase_timestamp, false)
            OR coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
            OR coalesce(order_estimated_delivery_date < order_purchase_timestamp, false)
            OR coalesce(order_delivered_carrier_date < order_approved_at, false)
            OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)) AS anomaly,
           strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month
    FROM purchase_orders o
),
clean AS (
    SELECT b.*, s.score, b.elig AND s.score IS NOT NULL AS relig,
           CASE WHEN delay_days IS NULL THEN 'not_applicable' WHEN delay_days <= 0 THEN 'on_time_or_early'
                WHEN delay_days <= 3 THEN 'slight_delay' WHEN delay_days <= 7 THEN 'moderate_delay'
                ELSE 'severe_delay' END AS delay_category
    FROM base b LEFT JOIN sel s USING (order_id)
)
SELECT order_id, order_status, CAST(delay_days AS INTEGER) AS delay_days,
       round(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 3600.0, 4) AS delay_hours_raw,
       delay_category,
       CAST(CASE WHEN delay_days > 0 THEN 1 WHEN delay_days <= 0 THEN 0 END AS INTEGER) AS is_delayed,
       CAST(anomaly AS INTEGER) AS has_date_anomaly, CAST(elig AS INTEGER) AS is_delivery_eligible,
       CASE WHEN NOT coalesce(order_status = 'delivered', false) THEN 'not_delivered'
            WHEN order_delivered_customer_date IS NULL AND order_estimated_delivery_date IS NULL THEN 'missing_both_delivery_dates'
            WHEN order_delivered_customer_date IS NULL THEN 'missing_actual_delivery_date'
            WHEN order_estimated_delivery_date IS NULL THEN 'missing_estimated_delivery_date'
            ELSE 'eligible' END AS delivery_eligibility_reason,
       purchase_month,
       CAST(CASE WHEN purchase_month IS NULL THEN NULL WHEN purchase_month IN ('2016-09', '2016-12', '2018-09', '2018-10') THEN 0 ELSE 1 END AS INTEGER) AS is_primary_month,
       CAST(score AS INTEGER) AS selected_review_score, CAST(relig AS INTEGER) AS is_review_eligible,
       CASE WHEN NOT elig THEN 'delivery_ineligible' WHEN score IS NULL THEN 'no_selected_review' ELSE 'eligible' END AS review_eligibility_reason
FROM clean

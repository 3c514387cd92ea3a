WITH dpays AS (SELECT DISTINCT * FROM order_payments),
s AS (SELECT order_id, list(payment_sequential ORDER BY payment_sequential) AS seq FROM dpays GROUP BY 1)
SELECT d.order_id, count(*) AS payment_records, CAST(sum(payment_value) AS DECIMAL(22,2)) AS payment_total,
       count(DISTINCT payment_type) AS distinct_types, max(payment_installments) AS max_installments,
       CAST(CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS INTEGER) AS has_multiple_payments,
       CAST(CASE WHEN count(DISTINCT payment_type) > 1 THEN 1 ELSE 0 END AS INTEGER) AS has_multiple_types,
       CAST(CASE WHEN any_value(s.seq) = generate_series(1, count(*)) THEN 0 ELSE 1 END AS INTEGER) AS has_sequence_gap
FROM dpays d JOIN s USING (order_id) GROUP BY d.order_id

WITH dpays AS (SELECT DISTINCT * FROM order_payments),
s AS (SELECT order_id, count(*) AS payment_rows, list(payment_sequential ORDER BY payment_sequential) AS sequence FROM dpays GROUP BY 1)
SELECT order_id, payment_rows, sequence FROM s
WHERE sequence <> generate_series(1, payment_rows)

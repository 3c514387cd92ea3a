WITH dpays AS (SELECT DISTINCT * FROM order_payments),
bytype AS (SELECT order_id, payment_type, sum(payment_value) AS v FROM dpays GROUP BY 1, 2),
prim AS (
    SELECT order_id, payment_type AS primary_payment_type, v AS primary_type_value,
           count(*) OVER (PARTITION BY order_id) AS payment_types,
           row_number() OVER (PARTITION BY order_id ORDER BY v DESC, payment_type ASC) AS rn
    FROM bytype
)
SELECT order_id, primary_payment_type, CAST(primary_type_value AS DECIMAL(22,2)) AS primary_type_value, payment_types FROM prim WHERE rn = 1

WITH dlines AS (SELECT DISTINCT * FROM order_lines), dpays AS (SELECT DISTINCT * FROM order_payments),
raw AS (SELECT (SELECT sum(price) FROM dlines) AS p, (SELECT sum(freight_value) FROM dlines) AS f, (SELECT sum(payment_value) FROM dpays) AS v),
der AS (
    SELECT sum(l.p) AS p, sum(l.f) AS f, sum(pp.v) AS v
    FROM purchase_orders o LEFT JOIN (SELECT order_id, sum(price) AS p, sum(freight_value) AS f FROM dlines GROUP BY 1) l USING (order_id)
         LEFT JOIN (SELECT order_id, sum(payment_value) AS v FROM dpays GROUP BY 1) pp USING (order_id)
),
t AS (
    SELECT 'price_total' AS total_name, raw.p AS r, coalesce(der.p, 0) AS d FROM raw, der
    UNION ALL SELECT 'freight_total', raw.f, coalesce(der.f, 0) FROM raw, der
    UNION ALL SELECT 'item_total', raw.p + raw.f, coalesce(der.p, 0) + coalesce(der.f, 0) FROM raw, der
    UNION ALL SELECT 'payment_total', raw.v, coalesce(der.v, 0) FROM raw, der
)
SELECT total_name, CAST(r AS DECIMAL(24,2)) AS raw_total, CAST(d AS DECIMAL(24,2)) AS derived_total, CAST(d - r AS DECIMAL(25,2)) AS difference,
       abs(d - r) <= 0.01 AS passed
FROM t

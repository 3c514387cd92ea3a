WITH dlines AS (SELECT DISTINCT * FROM order_lines), dpays AS (SELECT DISTINCT * FROM order_payments),
g AS (
    SELECT o.order_id, l.t AS lt, pp.v AS paid, pp.v - l.t AS gap
    FROM purchase_orders o LEFT JOIN (SELECT order_id, sum(price + freight_value) AS t FROM dlines GROUP BY 1) l USING (order_id)
         LEFT JOIN (SELECT order_id, sum(payment_value) AS v FROM dpays GROUP BY 1) pp USING (order_id)
)
SELECT count_if(abs(gap) <= 0.01) AS matched, count_if(gap > 0.01) AS overpaid, count_if(gap < -0.01) AS underpaid,
       count_if(gap IS NULL) AS missing_side, CAST(min(abs(gap)) AS DOUBLE) AS min_abs_gap,
       CAST(median(abs(gap)) AS DOUBLE) AS median_abs_gap, CAST(max(abs(gap)) AS DOUBLE) AS max_abs_gap
FROM g

WITH dlines AS (SELECT DISTINCT * FROM order_lines), dpays AS (SELECT DISTINCT * FROM order_payments),
bytype AS (SELECT order_id, payment_type, sum(payment_value) AS v FROM dpays GROUP BY 1, 2),
prim AS (
    SELECT order_id, payment_type AS primary_payment_type, v AS primary_type_value,
           count(*) OVER (PARTITION BY order_id) AS payment_types,
           row_number() OVER (PARTITION BY order_id ORDER BY v DESC, payment_type ASC) AS rn
    FROM bytype
),
items AS (
    SELECT l.order_id, count(*) AS item_count, count(DISTINCT l.product_id) AS distinct_products, count(DISTINCT l.seller_id) AS distinct_sellers,
           sum(l.price) AS p, sum(l.freight_value) AS f, count(DISTINCT pr.product_category_name) AS ncat,
           min(pr.product_category_name) AS cat
    FROM dlines l LEFT JOIN products pr USING (product_id) GROUP BY 1
),
pay AS (SELECT order_id, count(*) AS n, sum(payment_value) AS total, max(payment_installments) AS mi FROM dpays GROUP BY 1)
SELECT o.order_id, coalesce(i.item_count, 0) AS item_count, coalesce(i.distinct_products, 0) AS distinct_products,
       coalesce(i.distinct_sellers, 0) AS distinct_sellers,
       CAST(coalesce(i.p, 0) AS DECIMAL(22,2)) AS items_price_total, CAST(coalesce(i.f, 0) AS DECIMAL(22,2)) AS items_freight_total,
       CAST(coalesce(i.p + i.f, 0) AS DECIMAL(22,2)) AS items_total,
       CASE WHEN i.ncat = 1 THEN i.cat END AS single_category,
       coalesce(pay.n, 0) AS payment_record_count, CAST(pay.total AS DECIMAL(22,2)) AS payment_total,
       pr.primary_payment_type, pay.mi AS max_installments,
       CAST(CASE WHEN i.order_id IS NOT NULL AND pay.order_id IS NOT NULL THEN pay.total - (i.p + i.f) END AS DECIMAL(22,2)) AS payment_difference,
       CAST(CASE WHEN o.order_status = 'delivered' AND o.order_delivered_carrier_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
                 AND o.order_estimated_delivery_date IS NOT NULL AND o.order_delivered_customer_date >= o.order_delivered_carrier_date
                 THEN 1 ELSE 0 END AS INTEGER) AS is_transit_eligible,
       CASE WHEN o.order_status = 'delivered' AND o.order_delivered_carrier_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
                 AND o.order_estimated_delivery_date IS NOT NULL AND o.order_delivered_customer_date >= o.order_delivered_carrier_date
            THEN round(date_diff('second', o.order_delivered_carrier_date, o.order_delivered_customer_date) / 86400.0, 4) END AS transit_days
FROM purchase_orders o LEFT JOIN items i USING (order_id) LEFT JOIN pay USING (order_id)
     LEFT JOIN (SELECT * FROM prim WHERE rn = 1) pr USING (order_id)

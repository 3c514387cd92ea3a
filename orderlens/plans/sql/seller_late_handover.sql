WITH o AS (
  SELECT * FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_carrier_date IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), s AS (
  SELECT l.seller_id, l.order_id, bool_or(o.order_delivered_carrier_date > l.shipping_limit_date) AS late,
    bool_or(CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) AS delayed
  FROM order_lines l JOIN o USING (order_id) GROUP BY ALL
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (late) AS late_handovers, count(*) FILTER (late) / count(*) AS late_handover_rate,
  count(*) FILTER (delayed) AS delayed_orders, count(*) FILTER (delayed AND late) AS delayed_after_late_handover,
  count(*) FILTER (delayed AND NOT late) AS delayed_after_timely_handover
FROM s GROUP BY seller_id

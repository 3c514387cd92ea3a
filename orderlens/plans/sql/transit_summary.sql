WITH t AS (
    SELECT round(date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) / 86400.0, 4) AS d
    FROM purchase_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
      AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date >= order_delivered_carrier_date
)
SELECT count(*) AS transit_orders, round(avg(d), 4) AS mean_transit_days, round(median(d), 4) AS median_transit_days FROM t

-- uses: order_shipments
SELECT this.order_id, this.seller_id,
       count(earlier.order_id) AS prior_orders,
       count(*) FILTER (earlier.is_late) AS prior_late,
       100 * avg(earlier.is_late::INT) AS prior_late_pct
FROM order_shipments this
LEFT JOIN (FROM order_shipments WHERE order_status = 'delivered') AS earlier
       ON earlier.seller_id = this.seller_id
      AND earlier.order_id <> this.order_id
      AND earlier.order_delivered_customer_date >= this.order_purchase_timestamp - INTERVAL 90 DAY
      AND earlier.order_delivered_customer_date < this.order_purchase_timestamp
GROUP BY ALL

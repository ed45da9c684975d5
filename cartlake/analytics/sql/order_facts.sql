-- uses: order_outcomes, silver_order_items, silver_payments
SELECT order_id, order_status, strftime(order_purchase_timestamp, '%Y-%m') AS month_year,
       customer_state, items.*, payments.*, reviews.*, delay_days, is_late
FROM order_outcomes o
LEFT JOIN raw_customers USING (customer_id),
LATERAL (
    SELECT count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
           sum(price) AS item_total, sum(freight_value) AS freight_total
    FROM silver_order_items WHERE order_id = o.order_id
) AS items,
LATERAL (
    SELECT count(*) AS payment_count, sum(payment_value) AS paid_total
    FROM silver_payments WHERE order_id = o.order_id
) AS payments,
LATERAL (
    SELECT count(*) AS review_count, avg(review_score) AS avg_review_score
    FROM raw_reviews WHERE order_id = o.order_id
) AS reviews

-- uses: order_outcomes
SELECT order_id, delay_days, is_late, review_score
FROM order_outcomes
JOIN raw_reviews USING (order_id)
WHERE order_status = 'delivered'

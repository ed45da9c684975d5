-- uses: gold_deliveries_reviews
SELECT avg(delay_days) AS avg_delivery_days,
       100 * avg(is_late::INT) AS lateness_rate_pct,
       avg(review_score) AS avg_review_score
FROM gold_deliveries_reviews

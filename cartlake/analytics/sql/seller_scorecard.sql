-- uses: order_shipments
WITH delivered AS (
    FROM order_shipments WHERE order_status = 'delivered'
), scores AS (
    SELECT seller_id, avg(review_score) AS avg_review_score
    FROM delivered
    JOIN raw_reviews USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, seller_state,
       coalesce(sum(items), 0)::BIGINT AS item_count,
       coalesce(sum(price), 0) AS ca,
       count(order_id) AS order_count,
       100 * avg(is_late::INT) AS lateness_rate_pct,
       avg_review_score
FROM raw_sellers
LEFT JOIN delivered USING (seller_id)
LEFT JOIN scores USING (seller_id)
GROUP BY ALL

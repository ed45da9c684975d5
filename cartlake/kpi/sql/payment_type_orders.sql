-- uses: gold_sales_items
SELECT payment_type, count(DISTINCT order_id) AS count
FROM gold_sales_items
GROUP BY ALL
ORDER BY count DESC, payment_type

-- uses: gold_sales
SELECT *, round(10000 * count / sum(count) OVER ()) / 100 AS percentage
FROM (SELECT payment_type, count(*) AS count FROM gold_sales GROUP BY ALL)
ORDER BY count DESC, payment_type

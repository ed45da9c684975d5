-- uses: gold_deliveries_reviews
SELECT *, round(10000 * count / sum(count) OVER ()) / 100 AS percentage
FROM (
    SELECT is_late, count(*) AS count, avg(review_score) AS avg_score
    FROM gold_deliveries_reviews
    GROUP BY ALL
)
ORDER BY is_late

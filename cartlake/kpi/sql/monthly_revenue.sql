-- uses: gold_sales
SELECT *, round(10000 * monthly_ca / nullif(sum(monthly_ca) OVER (), 0)) / 100 AS percentage
FROM (SELECT month_year, sum(payment_value) AS monthly_ca FROM gold_sales GROUP BY ALL)
ORDER BY month_year

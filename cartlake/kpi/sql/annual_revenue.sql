-- uses: gold_sales
SELECT *, round(10000 * annual_ca / nullif(sum(annual_ca) OVER (), 0)) / 100 AS percentage
FROM (
    SELECT month_year[:4]::INT AS year, sum(payment_value) AS annual_ca
    FROM gold_sales
    GROUP BY ALL
)
ORDER BY year

-- uses: distinct_item_prices
SELECT month_year, sum(price) AS monthly_ca
FROM distinct_item_prices
GROUP BY ALL
ORDER BY month_year

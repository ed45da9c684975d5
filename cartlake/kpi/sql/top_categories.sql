-- uses: gold_products_sellers
SELECT *, round(10000 * ca / nullif(sum(ca) OVER (), 0)) / 100 AS percentage
FROM (
    SELECT product_category_name_english, sum(price) AS ca FROM gold_products_sellers GROUP BY ALL
)
ORDER BY ca DESC, product_category_name_english
LIMIT 10

-- uses: gold_products_sellers
SELECT *,
       row_number() OVER ranking AS rank,
       sum(ca) OVER ranking AS cumulative_ca,
       100 * sum(ca) OVER ranking / nullif(sum(ca) OVER (), 0) AS cumulative_pct
FROM (
    SELECT product_id, sum(price) AS ca
    FROM gold_products_sellers
    WHERE price IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY ca DESC, product_id)

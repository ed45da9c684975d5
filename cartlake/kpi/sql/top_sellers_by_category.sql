-- uses: gold_products_sellers
SELECT product_category_name_english,
       row_number() OVER (category ORDER BY ca DESC, seller_id) AS rank,
       seller_id,
       ca,
       100 * ca / nullif(sum(ca) OVER category, 0) AS share_pct
FROM (
    SELECT product_category_name_english, seller_id, sum(price) AS ca
    FROM gold_products_sellers
    WHERE price IS NOT NULL
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY product_category_name_english)
QUALIFY rank <= 10

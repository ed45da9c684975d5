-- uses: products_bought_together
WITH RECURSIVE links AS (
    SELECT product_a AS product_id, product_b AS neighbour FROM products_bought_together
    UNION ALL
    SELECT product_b, product_a FROM products_bought_together
), reached (start, product_id) AS (
    SELECT product_id, product_id FROM raw_order_items
    UNION
    SELECT start, neighbour FROM reached JOIN links USING (product_id) WHERE start < neighbour
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT product_id, min(start) AS family_id FROM reached GROUP BY ALL)

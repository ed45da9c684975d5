-- uses: gold_sales, silver_order_items
WITH amounts AS (
    SELECT order_id, month_year, (100 * coalesce(sum(payment_value), 0))::HUGEINT AS amount
    FROM gold_sales GROUP BY ALL
), lines AS (
    SELECT order_id, product_id, seller_id, month_year, amount,
           coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS billed
    FROM amounts LEFT JOIN silver_order_items USING (order_id)
    GROUP BY ALL
), weighed AS (
    SELECT *, if(max(billed) OVER (PARTITION BY order_id) > 0, greatest(100 * billed, 0), 1)::HUGEINT
              AS weight
    FROM lines
), cut AS (
    SELECT *, abs(amount) * weight // sum(weight) OVER own AS cents,
           abs(amount) * weight % sum(weight) OVER own AS lost
    FROM weighed
    WINDOW own AS (PARTITION BY order_id)
), ranked AS (
    SELECT *, abs(amount) - sum(cents) OVER (PARTITION BY order_id) AS spare,
           row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, product_id, seller_id) AS rank
    FROM cut
)
SELECT order_id, product_id, seller_id, month_year, billed,
       (sign(amount) * (cents + (rank <= spare)::INT))::BIGINT * 0.01 AS paid
FROM ranked

-- uses: gold_sales, gold_sales_items, distinct_item_prices, silver_order_items
WITH amounts AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month_year FROM raw_orders
    UNION ALL BY NAME
    SELECT month_year, payment_value AS paid_revenue FROM gold_sales
    UNION ALL BY NAME
    SELECT month_year, payment_value AS delivered_paid
    FROM gold_sales SEMI JOIN gold_sales_items USING (order_id)
    UNION ALL BY NAME
    SELECT month_year, payment_value AS fanout_paid FROM gold_sales_items
    UNION ALL BY NAME
    SELECT month_year, price AS item_revenue
    FROM silver_order_items
    JOIN (SELECT DISTINCT order_id, month_year FROM gold_sales_items) USING (order_id)
    UNION ALL BY NAME
    SELECT month_year, price AS distinct_price_revenue FROM distinct_item_prices
)
SELECT month_year, coalesce(sum(COLUMNS(* EXCLUDE (month_year))), 0)
FROM amounts
GROUP BY month_year

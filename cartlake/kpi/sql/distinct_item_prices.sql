-- uses: gold_sales_items
SELECT DISTINCT order_id, month_year, price
FROM gold_sales_items

-- uses: average_cart, delivery_summary, top_categories, payment_mix
SELECT total_revenue, carts.average_cart, delivery_summary.*,
       product_category_name_english AS top_category, category.percentage AS top_category_pct,
       payment_type AS top_payment_type, payment.percentage AS top_payment_pct
FROM average_cart AS carts
POSITIONAL JOIN delivery_summary
POSITIONAL JOIN (FROM top_categories ORDER BY ca DESC, 1 LIMIT 1) AS category
POSITIONAL JOIN (FROM payment_mix ORDER BY count DESC, 1 LIMIT 1) AS payment

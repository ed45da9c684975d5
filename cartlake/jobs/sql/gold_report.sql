-- uses: item_revenue_monthly, payment_type_orders, annual_revenue_fanout, monthly_revenue_fanout
-- uses: payment_mix_fanout, lateness_impact, top_categories, top_sellers
-- uses: item_revenue_total, average_cart_fanout, delivery_summary
SELECT 'kpi_' || name AS kpi, label, value, percentage
FROM (
    SELECT 'item_revenue_monthly', month_year, monthly_ca::DOUBLE, NULL FROM item_revenue_monthly
    UNION ALL SELECT 'payment_type_orders', *, NULL FROM payment_type_orders
    UNION ALL SELECT 'annual_revenue_fanout', * FROM annual_revenue_fanout
    UNION ALL SELECT 'monthly_revenue_fanout', * FROM monthly_revenue_fanout
    UNION ALL SELECT 'payment_mix_fanout', * FROM payment_mix_fanout
    UNION ALL SELECT 'lateness_impact', * EXCLUDE (count) FROM lateness_impact
    UNION ALL SELECT 'top_categories', * FROM top_categories
    UNION ALL SELECT 'top_sellers', seller_id, ca, percentage FROM top_sellers
    UNION ALL SELECT 'item_revenue_total', *, NULL
        FROM item_revenue_total UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
    UNION ALL SELECT 'average_cart_fanout', 'average_cart', *, NULL FROM average_cart_fanout
    UNION ALL SELECT 'delivery_summary', *, NULL
        FROM delivery_summary UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
) AS lines (name, label, value, percentage)

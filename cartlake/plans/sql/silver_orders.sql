-- uses: approval_repair_audit
SELECT raw_orders.* REPLACE (coalesce(new_approved_at, order_approved_at) AS order_approved_at)
FROM raw_orders
LEFT JOIN approval_repair_audit USING (order_id)

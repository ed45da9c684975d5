-- uses: silver_order_items, silver_payments
WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS billed
    FROM silver_order_items
    GROUP BY ALL
), receipts AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM silver_payments GROUP BY ALL
)
SELECT order_id, billed, paid, paid - billed AS difference,
       CASE WHEN billed IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payments'
            WHEN paid > billed THEN 'overpaid'
            ELSE 'underpaid'
       END AS finding
FROM bills
FULL JOIN receipts USING (order_id)
WHERE billed IS DISTINCT FROM paid

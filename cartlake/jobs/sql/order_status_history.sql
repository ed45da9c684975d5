-- uses: order_versions
WITH starts AS (
    FROM order_versions
    WINDOW entries AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER entries = 1
         OR order_status IS DISTINCT FROM lag(order_status) OVER entries
)
SELECT order_id, row_number() OVER periods AS version, order_status, updated_at AS valid_from,
       lead(updated_at) OVER periods AS valid_to, lead(order_id) OVER periods IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)

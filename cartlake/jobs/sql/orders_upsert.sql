-- uses: order_versions
SELECT * EXCLUDE (update_id, exported_at)
FROM order_versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1

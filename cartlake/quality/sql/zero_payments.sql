SELECT * REPLACE (0::DECIMAL(10, 2) AS payment_value)
FROM raw_payments
WHERE try_cast(raw_payments.payment_value::VARCHAR AS DECIMAL(10, 2)) = 0

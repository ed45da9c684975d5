-- Amounts go through text so that they are rounded as they were written, not as doubles.
SELECT order_id,
       payment_sequential::SMALLINT AS payment_sequential,
       if(payment_type = 'not_defined', 'voucher', payment_type) AS payment_type,
       payment_installments::SMALLINT AS payment_installments,
       try_cast(payment_value::VARCHAR AS DECIMAL(10, 2)) AS payment_value
FROM raw_payments

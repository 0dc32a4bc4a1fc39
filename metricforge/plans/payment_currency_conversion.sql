SELECT payment_id, order_id, currency, amount,
       CAST(amount * CASE WHEN currency = 'GBP' THEN 1.22 WHEN currency = 'EUR' THEN 1.08
                          WHEN currency = 'CAD' THEN 0.75 WHEN currency = 'AUD' THEN 0.68 ELSE 1.00 END
            AS DECIMAL(22, 4)) AS amount_usd
FROM raw_payments

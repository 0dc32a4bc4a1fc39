SELECT customer_id, first_name, last_name, email, date_of_birth, first_order_date, customer_tier, _loaded_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY _loaded_at DESC) AS rn FROM raw_customers)
WHERE rn = 1

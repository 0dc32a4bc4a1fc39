SELECT customer_tier AS value, COUNT(*) AS n_records FROM raw_customers
WHERE customer_tier IS NOT NULL AND customer_tier NOT IN ('Gold', 'Silver', 'Bronze')
GROUP BY customer_tier

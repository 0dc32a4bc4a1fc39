SELECT customer_id, date_of_birth,
       CAST(year(DATE '2024-07-01') - year(date_of_birth) AS INTEGER) AS age_years,
       CAST(12 * (year(DATE '2024-07-01') - year(date_of_birth)) + 7 - month(date_of_birth) AS INTEGER) AS age_months,
       CAST(DATE '2024-07-01' - date_of_birth AS INTEGER) AS age_days
FROM raw_customers

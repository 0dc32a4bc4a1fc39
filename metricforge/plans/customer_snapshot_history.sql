WITH r AS (
  SELECT DISTINCT customer_id, first_name, last_name, email, date_of_birth, first_order_date, customer_tier, _loaded_at
  FROM raw_customers
), l AS (
  SELECT *, LAG(struct_pack(first_name, last_name, email, date_of_birth, first_order_date, customer_tier))
              OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS prev
  FROM r
), o AS (
  SELECT * FROM l
  WHERE prev IS NULL
     OR prev IS DISTINCT FROM struct_pack(first_name, last_name, email, date_of_birth, first_order_date, customer_tier)
)
SELECT customer_id, first_name, last_name, email, date_of_birth, first_order_date, customer_tier,
       _loaded_at AS valid_from,
       LEAD(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS valid_to,
       LEAD(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) IS NULL AS is_current
FROM o

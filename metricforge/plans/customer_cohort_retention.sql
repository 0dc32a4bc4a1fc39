WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM raw_orders WHERE customer_id IS NOT NULL
), f AS (SELECT customer_id, MIN(m) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST(12 * (year(a.m) - year(f.cohort_month)) + month(a.m) - month(f.cohort_month) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM a JOIN f USING (customer_id) JOIN s USING (cohort_month)
GROUP BY f.cohort_month, months_since, s.cohort_size

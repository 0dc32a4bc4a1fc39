WITH o AS (
  SELECT order_id, status AS order_status,
         CAST(COALESCE(amount, 0) * CASE WHEN country = 'UK' THEN 1.22 WHEN country = 'CA' THEN 0.75
                                         WHEN country = 'AU' THEN 0.68 ELSE 1.00 END AS DECIMAL(38, 4)) AS order_amount_usd
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) AS rn FROM raw_orders)
  WHERE rn = 1
), p AS (
  SELECT order_id,
         SUM(usd) FILTER (WHERE payment_status = 'successful') AS paid,
         SUM(usd) FILTER (WHERE payment_status = 'refunded') AS refunded
  FROM (SELECT DISTINCT * FROM raw_payments) AS d,
       LATERAL (SELECT d.amount * CASE WHEN d.currency = 'GBP' THEN 1.22 WHEN d.currency = 'EUR' THEN 1.08
                                       WHEN d.currency = 'CAD' THEN 0.75 WHEN d.currency = 'AUD' THEN 0.68
                                       ELSE 1.00 END AS usd)
  GROUP BY order_id
)
SELECT COALESCE(o.order_id, p.order_id) AS order_id, o.order_status, o.order_amount_usd,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(38, 4)) AS paid_usd,
       CAST(COALESCE(p.refunded, 0) AS DECIMAL(38, 4)) AS refunded_usd,
       CAST(COALESCE(p.paid, 0) - COALESCE(p.refunded, 0) - o.order_amount_usd AS DECIMAL(38, 4)) AS difference_usd
FROM o FULL JOIN p ON o.order_id = p.order_id

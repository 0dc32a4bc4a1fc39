SELECT 'Q' || quarter(order_date - INTERVAL 3 MONTH) || '-' || year(order_date - INTERVAL 3 MONTH) AS order_fiscal_quarter,
       country, COUNT(*) AS completed_orders,
       CAST(SUM(COALESCE(amount, 0) * CASE WHEN country = 'UK' THEN 1.22 WHEN country = 'CA' THEN 0.75
                                            WHEN country = 'AU' THEN 0.68 ELSE 1.00 END) AS DECIMAL(38, 4)) AS revenue_usd
FROM raw_orders WHERE status = 'completed'
GROUP BY 1, 2

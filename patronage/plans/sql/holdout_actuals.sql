-- Holdout purchases, mean order value and revenue of each training customer.
WITH r AS (SELECT customer_id, CAST(count(*) - 1 AS DOUBLE) AS frequency,
         CAST(date_sub('day', min(order_date), max(order_date)) AS DOUBLE) AS recency,
         CAST(date_sub('day', min(order_date), TIMESTAMP '2021-09-30 00:00:00') AS DOUBLE) AS T,
         CASE WHEN count(*) > 1 THEN avg(CAST(order_value AS DOUBLE)) END AS monetary_value
  FROM (SELECT customer_id, invoice_no, min(invoice_date) AS order_date, sum(revenue) AS order_value
        FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id, invoice_no)
  GROUP BY customer_id HAVING date_sub('day', min(order_date), TIMESTAMP '2021-09-30 00:00:00') > 0),
o AS (
  SELECT customer_id, invoice_no, sum(revenue) AS v FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date > TIMESTAMP '2021-09-30 00:00:00' AND invoice_date <= TIMESTAMP '2021-12-31 00:00:00')
  GROUP BY customer_id, invoice_no
), a AS (SELECT customer_id, count(*) AS n, avg(CAST(v AS DOUBLE)) AS aov, sum(v) AS rev FROM o GROUP BY customer_id)
SELECT r.customer_id, coalesce(a.n, 0) AS actual_purchases, coalesce(a.aov, 0.0) AS actual_aov,
       CAST(coalesce(a.rev, 0) AS DECIMAL(38,4)) AS actual_revenue
FROM r LEFT JOIN a USING (customer_id)

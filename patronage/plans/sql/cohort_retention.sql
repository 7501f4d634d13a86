-- Customers and revenue in each month after a cohort's first purchase.
WITH u AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue
  FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00'
), c AS (SELECT customer_id, min(month) AS cohort_month FROM u GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, DATE '2021-09-01') + 1)) AS months_since FROM sizes
), seen AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT customer_id) AS n, sum(revenue) AS revenue
  FROM u JOIN c USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size, coalesce(n, 0) AS active_customers,
       coalesce(n, 0) / cohort_size AS retention_rate, CAST(coalesce(revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM grid LEFT JOIN seen USING (cohort_month, months_since)

-- Mean gap in fractional days between a customer's distinct purchase times.
WITH t AS (
  SELECT DISTINCT customer_id, invoice_date FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND NOT coalesce(quantity <= 0, false) AND NOT coalesce(unit_price <= 0, false)
), g AS (
  SELECT customer_id, epoch(invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)) / 86400.0 AS gap
  FROM t
)
SELECT customer_id, count(*) AS n_purchase_times, avg(gap) AS mean_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2

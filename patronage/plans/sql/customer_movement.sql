-- Monthly balance of the customer base under the 90-day rule, each month judged on its own.
WITH u AS (
  SELECT customer_id, invoice_date, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0
), months AS (
  SELECT CAST(s AS DATE) AS month, s, s + INTERVAL 1 MONTH AS e
  FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2021-12-01', INTERVAL 1 MONTH) AS g(s)
), c AS (
  SELECT month, customer_id,
         bool_or(invoice_date > s - INTERVAL 90 DAY AND invoice_date <= s) AS at_start,
         bool_or(invoice_date > e - INTERVAL 90 DAY AND invoice_date <= e) AS at_end,
         min(invoice_date) > max(s) AS is_new,
         coalesce(sum(revenue) FILTER (WHERE invoice_date > s), 0) AS revenue
  FROM months JOIN u ON invoice_date <= e GROUP BY month, customer_id
)
SELECT month,
       count(*) FILTER (WHERE at_start) AS active_at_start,
       count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE at_end AND NOT at_start AND NOT is_new) AS returned_customers,
       count(*) FILTER (WHERE at_start AND NOT at_end) AS lapsed_customers,
       count(*) FILTER (WHERE at_end) AS active_at_end,
       coalesce(sum(revenue) FILTER (WHERE is_new), 0) AS new_revenue,
       coalesce(sum(revenue) FILTER (WHERE at_end AND NOT at_start AND NOT is_new), 0) AS returned_revenue,
       coalesce(sum(revenue) FILTER (WHERE NOT is_new AND NOT (at_end AND NOT at_start)), 0) AS kept_revenue
FROM months LEFT JOIN c USING (month) GROUP BY month

-- Churn-risk covariates of every customer with a usable line up to the cutoff.
SELECT customer_id, CAST(count(DISTINCT invoice_no) AS DOUBLE) AS n_orders,
       ln(1 + CAST(sum(revenue) AS DOUBLE) / count(DISTINCT invoice_no)) AS log_monetary_value,
       CAST(count(DISTINCT stock_code) AS DOUBLE) AS product_diversity
FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id

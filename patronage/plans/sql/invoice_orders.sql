-- Orders per (customer, invoice) up to the cutoff.
SELECT customer_id, invoice_no, min(invoice_date) AS order_date, CAST(sum(revenue) AS DECIMAL(38,4)) AS order_value,
       count(*) AS n_lines
FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00')
GROUP BY customer_id, invoice_no

-- Every customer with 90 days or more since the last order at the cutoff.
WITH c AS (
  SELECT customer_id, min(order_date) AS f, max(order_date) AS la FROM (SELECT customer_id, invoice_no, min(invoice_date) AS order_date, sum(revenue) AS order_value
  FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND invoice_date <= TIMESTAMP '2021-09-30 00:00:00') GROUP BY customer_id, invoice_no) GROUP BY customer_id
)
SELECT customer_id, la AS last_order_date, CAST(date_sub('day', la, TIMESTAMP '2021-09-30 00:00:00') AS DOUBLE) AS recency_from_cutoff
FROM c WHERE date_sub('day', f, TIMESTAMP '2021-09-30 00:00:00') > 0 AND date_sub('day', la, TIMESTAMP '2021-09-30 00:00:00') >= 90

-- Revenue, orders and customers per country over all clean lines.
SELECT country, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers
FROM (SELECT *, CAST(quantity AS DECIMAL(20,0)) * unit_price AS revenue FROM invoice_lines
  WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0) GROUP BY country

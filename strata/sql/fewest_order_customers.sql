WITH g AS (
  SELECT f.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY total_orders, customer_key NULLS FIRST) AS INTEGER) AS customer_rank,
       customer_key, first_name, last_name, CAST(total_orders AS BIGINT) AS total_orders
FROM g ORDER BY customer_rank LIMIT 3

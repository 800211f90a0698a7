WITH g AS (
  SELECT f.customer_key, c.first_name, c.last_name, sum(f.sales_amount) AS total_revenue
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_key NULLS FIRST) AS INTEGER) AS customer_rank,
       customer_key, first_name, last_name, CAST(total_revenue AS BIGINT) AS total_revenue
FROM g ORDER BY customer_rank LIMIT 10

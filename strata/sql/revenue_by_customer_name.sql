SELECT c.first_name || ' ' || c.last_name AS customer_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST

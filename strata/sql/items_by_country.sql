SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST

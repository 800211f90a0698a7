WITH g AS (
  SELECT f.customer_key, c.first_name, c.last_name, sum(f.sales_amount) AS total_spending,
         (year(max(f.order_date)) * 12 + month(max(f.order_date))) - (year(min(f.order_date)) * 12 + month(min(f.order_date))) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY 1, 2, 3)
SELECT customer_key, first_name, last_name, CAST(total_spending AS BIGINT) AS total_spending, CAST(lifespan AS INTEGER) AS lifespan,
       CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END AS cust_segment
FROM g ORDER BY customer_key NULLS FIRST

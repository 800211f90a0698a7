WITH g AS (
  SELECT f.customer_key, sum(f.sales_amount) AS total_spending,
         (year(max(f.order_date)) * 12 + month(max(f.order_date))) - (year(min(f.order_date)) * 12 + month(min(f.order_date))) AS lifespan
  FROM fact_sales f GROUP BY 1)
SELECT CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END AS cust_segment,
       CAST(count(customer_key) AS BIGINT) AS total_customers
FROM g GROUP BY 1 ORDER BY 2, 1

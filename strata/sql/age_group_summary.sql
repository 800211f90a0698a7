WITH b AS (
  SELECT f.customer_key, c.customer_number, coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
         CAST(2025 - year(c.birth_date) AS INTEGER) AS age,
         count(DISTINCT f.order_number) AS total_orders, sum(f.sales_amount) AS total_sales, sum(f.quantity) AS total_quantity,
         count(DISTINCT f.product_key) AS total_products, max(f.order_date) AS last_order_date,
         CAST((year(max(f.order_date)) * 12 + month(max(f.order_date))) - (year(min(f.order_date)) * 12 + month(min(f.order_date))) AS INTEGER) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3, 4),
r AS (
  SELECT customer_key, customer_number, customer_name, age,
         CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
              WHEN age BETWEEN 40 AND 49 THEN '40-49' ELSE '50 and Above' END AS age_group,
         CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END AS customer_segment,
         last_order_date,
         CAST((2025 * 12 + 1) - (year(last_order_date) * 12 + month(last_order_date)) AS INTEGER) AS recency,
         CAST(total_orders AS BIGINT) AS total_orders, CAST(total_sales AS BIGINT) AS total_sales,
         CAST(total_quantity AS BIGINT) AS total_quantity, CAST(total_products AS BIGINT) AS total_products, lifespan,
         CAST(CASE WHEN total_sales = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_value,
         CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_spend
  FROM b)
SELECT age_group, CAST(count(customer_key) AS BIGINT) AS total_customers, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM r GROUP BY 1 ORDER BY 3 DESC NULLS LAST, 1

WITH b AS (
  SELECT f.product_key, p.product_name, p.category, p.subcategory, p.cost,
         max(f.order_date) AS last_sale_date,
         CAST((year(max(f.order_date)) * 12 + month(max(f.order_date))) - (year(min(f.order_date)) * 12 + month(min(f.order_date))) AS INTEGER) AS lifespan,
         count(DISTINCT f.order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers,
         sum(f.sales_amount) AS total_sales, sum(f.quantity) AS total_quantity,
         round(avg(CASE WHEN f.quantity != 0 THEN CAST(f.sales_amount AS DOUBLE) / f.quantity END), 1) AS avg_selling_price
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       CAST((2025 * 12 + 1) - (year(last_sale_date) * 12 + month(last_sale_date)) AS INTEGER) AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segment,
       lifespan, CAST(total_orders AS BIGINT) AS total_orders, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(total_quantity AS BIGINT) AS total_quantity, CAST(total_customers AS BIGINT) AS total_customers, avg_selling_price,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_revenue,
       CAST(CASE WHEN lifespan = 0 THEN 0 ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_revenue
FROM b

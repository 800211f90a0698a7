SELECT measure_name, CAST(measure_value AS BIGINT) AS measure_value FROM (
  SELECT 1 AS pos, 'Total Sales' AS measure_name, (SELECT sum(sales_amount) FROM fact_sales) AS measure_value
  UNION ALL SELECT 2, 'Average Price', (SELECT sum(price) // count(price) FROM fact_sales)
  UNION ALL SELECT 3, 'Total Orders', (SELECT count(DISTINCT order_number) FROM fact_sales)
  UNION ALL SELECT 4, 'Total Products', (SELECT count(*) FROM dim_products)
  UNION ALL SELECT 5, 'Total Customers', (SELECT count(*) FROM dim_customers)
  UNION ALL SELECT 6, 'Total customers who Placed Order', (SELECT count(DISTINCT customer_key) FROM fact_sales)
  UNION ALL SELECT 7, 'Total Quantities Sold', (SELECT sum(quantity) FROM fact_sales)) m
ORDER BY pos

WITH c AS (
  SELECT p.category, year(f.order_date) AS order_year, sum(f.sales_amount) AS total_sales,
         count(DISTINCT f.customer_key) AS total_customers, sum(f.quantity) AS total_quantity
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(total_sales) OVER (PARTITION BY order_year) AS year_total_sales FROM c)
SELECT category, CAST(order_year AS INTEGER) AS order_year, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(total_customers AS BIGINT) AS total_customers, CAST(total_quantity AS BIGINT) AS total_quantity,
       CAST(year_total_sales AS BIGINT) AS year_total_sales,
       CASE WHEN total_sales IS NULL OR year_total_sales IS NULL OR year_total_sales = 0 THEN NULL
            ELSE regexp_replace(regexp_replace(
                   printf('%.2f', round(CAST(total_sales AS DOUBLE) * 100 / year_total_sales, 2)),
                   '0+$', ''), '\.$', '') || '%' END AS percentage_of_year
FROM t ORDER BY order_year, total_sales DESC NULLS LAST, category NULLS FIRST

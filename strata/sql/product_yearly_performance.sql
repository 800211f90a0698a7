WITH y AS (
  SELECT p.product_name, CAST(year(f.order_date) AS INTEGER) AS year_of_sales, sum(f.sales_amount) AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
z AS (
  SELECT *, sum(current_sales) OVER (PARTITION BY product_name) // count(*) OVER (PARTITION BY product_name) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY product_name ORDER BY year_of_sales) AS previous_year_sales
  FROM y)
SELECT product_name, year_of_sales, CAST(current_sales AS BIGINT) AS current_sales, CAST(avg_sales AS BIGINT) AS avg_sales,
       CAST(current_sales - avg_sales AS BIGINT) AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       CAST(previous_year_sales AS BIGINT) AS previous_year_sales,
       CAST(current_sales - coalesce(previous_year_sales, 0) AS BIGINT) AS diff_py,
       CASE WHEN current_sales > previous_year_sales THEN 'Increased' WHEN current_sales < previous_year_sales THEN 'Decreased'
            ELSE 'This is First Year' END AS py_change
FROM z ORDER BY product_name NULLS FIRST, year_of_sales

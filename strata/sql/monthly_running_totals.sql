WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, sum(sales_amount) AS total_sales,
         sum(price) // count(price) AS sales_avg
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales, CAST(sales_avg AS BIGINT) AS sales_avg,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(sum(sales_avg) OVER (ORDER BY order_date) // count(sales_avg) OVER (ORDER BY order_date) AS BIGINT) AS running_avg
FROM m ORDER BY order_date

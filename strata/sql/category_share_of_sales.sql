WITH c AS (
  SELECT p.category, sum(f.sales_amount) AS category_total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1),
t AS (SELECT *, sum(category_total_sales) OVER () AS total_sales FROM c)
SELECT category, CAST(category_total_sales AS BIGINT) AS category_total_sales, CAST(total_sales AS BIGINT) AS total_sales,
       CASE WHEN category_total_sales IS NULL OR total_sales IS NULL OR total_sales = 0 THEN NULL
            ELSE regexp_replace(regexp_replace(
                   printf('%.2f', round(CAST(category_total_sales AS DOUBLE) * 100 / total_sales, 2)),
                   '0+$', ''), '\.$', '') || '%' END AS percentage_sales
FROM t ORDER BY category_total_sales DESC NULLS LAST, category NULLS FIRST

WITH g AS (
  SELECT p.product_name, sum(f.sales_amount) AS total_revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_revenue ASC NULLS FIRST, product_name NULLS FIRST) AS INTEGER) AS rank_products,
       product_name, CAST(total_revenue AS BIGINT) AS total_revenue
FROM g ORDER BY rank_products LIMIT 5

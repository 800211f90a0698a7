WITH c AS (
  SELECT product_id, product_name, cost,
         CASE WHEN cost BETWEEN 0 AND 800 THEN 'Low Price' WHEN cost > 800 AND cost <= 1400 THEN 'Medium Price'
              ELSE 'High Price' END AS cost_category
  FROM dim_products)
SELECT *, CAST(count(*) OVER (PARTITION BY cost_category) AS BIGINT) AS category_count FROM c

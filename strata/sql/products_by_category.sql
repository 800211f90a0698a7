SELECT category, CAST(count(product_id) AS BIGINT) AS products FROM dim_products GROUP BY 1 ORDER BY 2, 1 NULLS FIRST

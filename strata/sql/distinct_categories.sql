SELECT DISTINCT category FROM dim_products ORDER BY 1 NULLS FIRST

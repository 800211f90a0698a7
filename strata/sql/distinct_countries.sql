SELECT DISTINCT country FROM dim_customers ORDER BY 1 NULLS FIRST

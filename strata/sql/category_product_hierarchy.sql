SELECT DISTINCT category, subcategory, product_name FROM dim_products ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST

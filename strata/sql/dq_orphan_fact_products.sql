SELECT order_number, order_date, sales_amount FROM fact_sales f
WHERE f.product_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)

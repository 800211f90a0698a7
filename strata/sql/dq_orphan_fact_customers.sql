SELECT order_number, order_date, sales_amount FROM fact_sales f
WHERE f.customer_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)

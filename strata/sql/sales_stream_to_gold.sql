SELECT f.order_number, p.product_number, c.customer_id, f.order_date, f.ship_date, f.due_date, f.sales_amount, f.quantity, f.price
FROM fact_sales f LEFT JOIN dim_products p USING (product_key) LEFT JOIN dim_customers c USING (customer_key)

SELECT customer_key, first_name || ' ' || last_name AS customer_name, birth_date
FROM dim_customers WHERE birth_date = (SELECT min(birth_date) FROM dim_customers) ORDER BY customer_key

SELECT min(birth_date) AS oldest_customer, CAST(2025 - year(min(birth_date)) AS INTEGER) AS oldest_age,
       max(birth_date) AS youngest_customer, CAST(2025 - year(max(birth_date)) AS INTEGER) AS youngest_age
FROM dim_customers

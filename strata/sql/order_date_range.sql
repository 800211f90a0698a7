SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST((year(max(order_date)) * 12 + month(max(order_date))) - (year(min(order_date)) * 12 + month(min(order_date))) AS INTEGER) AS order_range_month,
       CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS order_range_year
FROM fact_sales

SELECT country, CAST(count(customer_id) AS BIGINT) AS customers FROM dim_customers GROUP BY 1 ORDER BY 2, 1 NULLS FIRST

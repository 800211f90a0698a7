SELECT customer_id, CAST(count(*) AS BIGINT) AS row_count FROM customer_rows WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1 ORDER BY 1

SELECT CASE WHEN cost BETWEEN 0 AND 800 THEN 'Low Price' WHEN cost > 800 AND cost <= 1400 THEN 'Medium Price'
            ELSE 'High Price' END AS cost_category, CAST(count(*) AS BIGINT) AS category_count
FROM dim_products GROUP BY 1 ORDER BY 2 DESC, 1

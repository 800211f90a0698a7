SELECT category, CAST(sum(cost) // count(cost) AS BIGINT) AS avg_cost FROM dim_products GROUP BY 1 ORDER BY 2 NULLS FIRST, 1 NULLS FIRST

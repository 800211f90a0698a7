SELECT cid, CAST(count(*) AS BIGINT) AS row_count FROM erp_loc_a101 GROUP BY 1 HAVING count(*) > 1 ORDER BY 1 NULLS FIRST

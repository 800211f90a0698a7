SELECT prd_id, CAST(count(*) AS BIGINT) AS row_count FROM crm_prd_info GROUP BY 1 HAVING count(*) > 1 OR prd_id IS NULL ORDER BY 1 NULLS FIRST

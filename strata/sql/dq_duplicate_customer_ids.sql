SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info GROUP BY 1 HAVING count(*) > 1 OR cst_id IS NULL ORDER BY 1 NULLS FIRST

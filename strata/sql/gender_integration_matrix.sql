SELECT DISTINCT c.cst_gndr AS crm_gender, e.gen AS erp_gender,
       CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(e.gen, 'n/a') END AS gender
FROM silver_customers c LEFT JOIN silver_erp_customers e ON e.cid = c.cst_key ORDER BY 1 NULLS FIRST, 2 NULLS FIRST

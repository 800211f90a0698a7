SELECT sls_ord_num, sls_prd_key FROM crm_sales_details s WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key)

SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS violations FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS v FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM silver_customers
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM silver_customers
  UNION ALL SELECT 'crm_prd_info', 'cat_id', cat_id FROM silver_products
  UNION ALL SELECT 'crm_prd_info', 'prd_key', prd_key FROM silver_products
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_products
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM silver_products
  UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM silver_sales
  UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', sls_prd_key FROM silver_sales
  UNION ALL SELECT 'erp_cust_az12', 'cid', cid FROM silver_erp_customers
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM silver_erp_customers
  UNION ALL SELECT 'erp_loc_a101', 'cid', cid FROM silver_locations
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM silver_locations
  UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2) t
WHERE length(v) > 50 GROUP BY 1, 2 ORDER BY 1, 2

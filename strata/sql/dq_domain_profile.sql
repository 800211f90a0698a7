SELECT layer, table_name, column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
  UNION ALL SELECT 'bronze', 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'bronze', 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'bronze', 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'bronze', 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
  UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM silver_customers
  UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_gndr', cst_gndr FROM silver_customers
  UNION ALL SELECT 'silver', 'crm_prd_info', 'prd_line', prd_line FROM silver_products
  UNION ALL SELECT 'silver', 'erp_cust_az12', 'gen', gen FROM silver_erp_customers
  UNION ALL SELECT 'silver', 'erp_loc_a101', 'cntry', cntry FROM silver_locations
  UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2) t
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3, 4 NULLS FIRST

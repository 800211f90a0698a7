SELECT table_name, column_name, CAST(sum(CASE WHEN v IS NOT NULL AND v != trim(v) THEN 1 ELSE 0 END) AS BIGINT) AS violations FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS v FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2) t
GROUP BY 1, 2 ORDER BY 1, 2

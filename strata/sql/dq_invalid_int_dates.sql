SELECT sls_ord_num, sls_prd_key, column_name, value FROM (
  SELECT sls_ord_num, sls_prd_key, 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_due_dt', sls_due_dt FROM crm_sales_details) t
WHERE value IS NOT NULL AND (value <= 0 OR length(CAST(value AS VARCHAR)) != 8 OR value < 19000101 OR value > 20510101)

SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt OR sls_ship_dt > sls_due_dt

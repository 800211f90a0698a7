SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price FROM silver_sales WHERE sls_price IS NULL OR sls_price <= 0

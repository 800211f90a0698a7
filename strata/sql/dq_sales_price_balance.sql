SELECT r.sls_sales AS old_sls_sales, r.sls_quantity, r.sls_price AS old_sls_price,
       CAST(CASE WHEN r.sls_sales IS NULL OR r.sls_sales <= 0 OR r.sls_sales != r.sls_quantity * abs(r.sls_price)
            THEN r.sls_quantity * abs(r.sls_price) ELSE r.sls_sales END AS INTEGER) AS sls_sales,
       CAST(CASE WHEN r.sls_price IS NULL OR r.sls_price < 0
            THEN CASE WHEN r.sls_quantity = 0 THEN NULL ELSE r.sls_sales // r.sls_quantity END ELSE r.sls_price END AS INTEGER) AS sls_price
FROM crm_sales_details r
WHERE r.sls_sales IS NULL OR r.sls_quantity IS NULL OR r.sls_price IS NULL OR r.sls_sales <= 0 OR r.sls_quantity <= 0
   OR r.sls_price <= 0 OR CAST(r.sls_sales AS BIGINT) != CAST(r.sls_quantity AS BIGINT) * r.sls_price
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST

-- Silver and gold layers over the raw tables, written independently of the DataFrame code.
silver_customers AS (
  SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
         CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
         cst_create_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
             cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
             cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) t
  WHERE rn = 1
),
silver_products AS (
  SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
              WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         prd_start_dt,
         CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
  FROM crm_prd_info
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
                   THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN sls_price IS NULL OR sls_price < 0
                   THEN CASE WHEN sls_quantity = 0 THEN NULL ELSE sls_sales // sls_quantity END
                   ELSE sls_price END AS INTEGER) AS sls_price
  FROM crm_sales_details
),
silver_erp_customers AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
         CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a'
              WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
              ELSE trim(cntry) END AS cntry
  FROM erp_loc_a101
),
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(e.gen, 'n/a') END AS gender,
         e.bdate AS birth_date, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_erp_customers e ON e.cid = c.cst_key
  LEFT JOIN silver_locations l ON l.cid = c.cst_key
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
           first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
           gender NULLS FIRST, birth_date NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM customer_rows
),
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
         g.cat AS category, g.subcat AS subcategory, g.maintenance, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN erp_px_cat_g1v2 g ON p.cat_id = g.id
  WHERE p.prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
           product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
           subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT)
           AS product_key, *
  FROM product_rows
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key
  LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
),

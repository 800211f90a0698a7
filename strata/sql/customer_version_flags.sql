SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       CAST(row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
         cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
         cst_gndr DESC NULLS LAST) AS INTEGER) AS flag_last
FROM crm_cust_info WHERE cst_id IS NOT NULL

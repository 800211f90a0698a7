SELECT sls_ord_num, CAST(count(*) AS BIGINT) AS line_count FROM crm_sales_details GROUP BY 1 HAVING count(*) > 1 ORDER BY 1

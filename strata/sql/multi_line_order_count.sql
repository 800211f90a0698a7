SELECT CAST(count(*) AS BIGINT) AS orders FROM (SELECT sls_ord_num FROM crm_sales_details GROUP BY 1 HAVING count(*) > 1) t

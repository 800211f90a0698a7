SELECT cid, cntry FROM erp_loc_a101 l
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cst_key = replace(l.cid, '-', ''))

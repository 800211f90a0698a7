SELECT cid, cntry FROM erp_loc_a101 WHERE cid IS NULL

SELECT DISTINCT cntry AS old_cntry,
       CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a' WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States' ELSE trim(cntry) END AS cntry
FROM erp_loc_a101 ORDER BY 1 NULLS FIRST

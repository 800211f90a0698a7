SELECT DISTINCT prd_line AS old_prd_line,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line
FROM crm_prd_info ORDER BY 1 NULLS FIRST

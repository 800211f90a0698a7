WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line, regexp_extract(file_name, '[^/]+$') AS base
  FROM extract_lines),
parsed AS (
  SELECT *, string_split(line, ',') AS p FROM lines WHERE line_no > 1 AND line != ''),
checked AS (
  SELECT *, coalesce(CASE base
    WHEN 'cust_info.csv' THEN len(p) = 7
         AND (p[1] = '' OR (regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL))
         AND (p[7] = '' OR (regexp_full_match(p[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p[7], '%Y-%m-%d') IS NOT NULL))
    WHEN 'prd_info.csv' THEN len(p) = 7
         AND (p[1] = '' OR (regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL))
         AND (p[4] = '' OR (regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL))
         AND (p[6] = '' OR (regexp_full_match(p[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p[6], '%Y-%m-%d') IS NOT NULL))
         AND (p[7] = '' OR (regexp_full_match(p[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p[7], '%Y-%m-%d') IS NOT NULL))
    WHEN 'sales_details.csv' THEN len(p) = 9
         AND (p[3] = '' OR (regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL))
         AND (p[4] = '' OR (regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL))
         AND (p[5] = '' OR (regexp_full_match(p[5], '-?[0-9]+') AND TRY_CAST(p[5] AS INTEGER) IS NOT NULL))
         AND (p[6] = '' OR (regexp_full_match(p[6], '-?[0-9]+') AND TRY_CAST(p[6] AS INTEGER) IS NOT NULL))
         AND (p[7] = '' OR (regexp_full_match(p[7], '-?[0-9]+') AND TRY_CAST(p[7] AS INTEGER) IS NOT NULL))
         AND (p[8] = '' OR (regexp_full_match(p[8], '-?[0-9]+') AND TRY_CAST(p[8] AS INTEGER) IS NOT NULL))
         AND (p[9] = '' OR (regexp_full_match(p[9], '-?[0-9]+') AND TRY_CAST(p[9] AS INTEGER) IS NOT NULL))
    WHEN 'CUST_AZ12.csv' THEN len(p) = 3
         AND (p[2] = '' OR (regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p[2], '%Y-%m-%d') IS NOT NULL))
    WHEN 'LOC_A101.csv' THEN len(p) = 2
    WHEN 'PX_CAT_G1V2.csv' THEN len(p) = 4
    ELSE FALSE END, FALSE) AS valid FROM parsed)
SELECT file_name, line_no, line FROM checked WHERE NOT valid ORDER BY file_name, line_no

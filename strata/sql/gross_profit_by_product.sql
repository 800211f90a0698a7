WITH dated AS (
  SELECT row_number() OVER () AS line, s.* FROM silver_sales s WHERE sls_order_dt IS NOT NULL
), versioned AS (
  SELECT d.line, p.prd_cost, row_number() OVER (PARTITION BY d.line ORDER BY p.prd_start_dt DESC, p.prd_id DESC) AS place
  FROM dated d JOIN silver_products p ON p.prd_key = d.sls_prd_key AND p.prd_start_dt <= d.sls_order_dt
), costed AS (
  SELECT d.*, v.prd_cost, v.line IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS has_cost
  FROM dated d LEFT JOIN (SELECT * FROM versioned WHERE place = 1) v USING (line)
)
SELECT sls_prd_key AS product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_sales) FILTER (has_cost) AS BIGINT) AS costed_sales,
       CAST(sum(sls_quantity * prd_cost) FILTER (has_cost) AS BIGINT) AS total_cost,
       CAST(sum(sls_sales - sls_quantity * prd_cost) FILTER (has_cost) AS BIGINT) AS gross_profit
FROM costed GROUP BY ALL

WITH lines AS (
  -- Cleansing keeps the order of rows, so delivered and cleansed lines meet by their position.
  SELECT year(s.sls_order_dt) AS order_year, r.sls_sales AS delivered, coalesce(s.sls_sales, 0) AS cleansed
  FROM (SELECT row_number() OVER () AS line, * FROM crm_sales_details) r
  POSITIONAL JOIN silver_sales s
), facts AS (
  SELECT year(order_date) AS order_year, sum(coalesce(sales_amount, 0)) AS gold_sales,
         sum(CASE WHEN product_key IS NULL OR customer_key IS NULL THEN coalesce(sales_amount, 0) ELSE 0 END) AS unmatched_sales
  FROM fact_sales GROUP BY ALL
), causes AS (
  SELECT order_year, sum(coalesce(delivered, 0)) AS delivered_sales,
         sum(CASE WHEN delivered IS NULL THEN cleansed ELSE 0 END) AS filled_missing,
         sum(CASE WHEN delivered <= 0 THEN cleansed - delivered ELSE 0 END) AS replaced_invalid,
         sum(CASE WHEN delivered > 0 THEN cleansed - delivered ELSE 0 END) AS corrected_mismatch, sum(cleansed) AS cleansed
  FROM lines GROUP BY ALL
)
SELECT CAST(c.order_year AS INTEGER) AS order_year, CAST(delivered_sales AS BIGINT) AS delivered_sales,
       CAST(filled_missing AS BIGINT) AS filled_missing, CAST(replaced_invalid AS BIGINT) AS replaced_invalid,
       CAST(corrected_mismatch AS BIGINT) AS corrected_mismatch, CAST(gold_sales - cleansed AS BIGINT) AS added_by_joins,
       CAST(gold_sales AS BIGINT) AS gold_sales, CAST(unmatched_sales AS BIGINT) AS unmatched_sales
FROM causes c JOIN facts f ON c.order_year IS NOT DISTINCT FROM f.order_year

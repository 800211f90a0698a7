WITH orders AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month, sales_amount FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date BETWEEN DATE '1900-01-01' AND DATE '2051-01-01'
), cohorts AS (SELECT customer_key, min(month) AS cohort_month FROM orders GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) / CAST(cohort_size AS DOUBLE) AS retention
FROM orders JOIN cohorts USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size

WITH lines AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details),
     sold AS (SELECT p, count(*) AS n FROM lines GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, x.n AS orders_a, y.n AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT o) FROM lines) AS DOUBLE) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM lines a JOIN lines b ON a.o = b.o AND a.p < b.p JOIN sold x ON x.p = a.p JOIN sold y ON y.p = b.p
GROUP BY a.p, b.p, x.n, y.n

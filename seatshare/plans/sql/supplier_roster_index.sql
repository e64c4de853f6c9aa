-- Suppliers serving each customer nation against that nation's share of customers.
WITH roster AS (
  SELECT DISTINCT l.l_suppkey, c.c_nationkey
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN customer c ON c.c_custkey = o.o_custkey
), total AS (SELECT COUNT(DISTINCT l_suppkey) AS t FROM roster),
per_nation AS (
  SELECT c_nationkey, COUNT(*) AS n_sup, COUNT(*) / (SELECT t FROM total) AS share_sup FROM roster GROUP BY 1
), pop AS (SELECT c_nationkey, COUNT(*) AS customers FROM customer GROUP BY 1),
j AS (
  SELECT p.c_nationkey, p.n_sup, p.share_sup, q.customers,
         q.customers / SUM(q.customers) OVER () AS pop_share
  FROM per_nation p JOIN pop q ON q.c_nationkey = p.c_nationkey
), i AS (SELECT *, share_sup / NULLIF(pop_share, 0) - 1 AS idx FROM j)
SELECT CAST(i.c_nationkey AS INTEGER) AS n_nationkey, n.n_name, CAST(i.n_sup AS BIGINT) AS n_sup, i.share_sup,
       CAST(i.customers AS BIGINT) AS customers, i.pop_share, i.idx,
       CASE WHEN i.idx > 0.05 THEN 'Overrepresented' WHEN i.idx < -0.05 THEN 'Underrepresented'
            WHEN i.idx IS NOT NULL THEN 'Directly Represented' END AS band
FROM i LEFT JOIN nation n ON n.n_nationkey = i.c_nationkey

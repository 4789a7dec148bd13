WITH quantities AS (
    SELECT l_orderkey, l_partkey, sum(l_quantity) AS quantity
    FROM lineitem
    WHERE l_partkey IS NOT NULL AND isfinite(l_quantity)
    GROUP BY ALL
)
SELECT a.l_partkey AS i, b.l_partkey AS j, sum(a.quantity * b.quantity) AS entry
FROM quantities AS a JOIN quantities AS b USING (l_orderkey)
GROUP BY ALL

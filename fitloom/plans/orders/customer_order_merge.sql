SELECT CASE WHEN o_orderkey IS NULL THEN 'customer_only' WHEN c_custkey IS NULL THEN 'order_only' ELSE 'both' END
        AS merge_side,
    coalesce(o_orderkey, c_custkey) AS row_key, if(o_orderkey IS NULL, c_custkey, o_custkey) AS customer_key,
    o_totalprice, c_name, c_acctbal, n_name
FROM orders FULL JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON n_nationkey = c_nationkey

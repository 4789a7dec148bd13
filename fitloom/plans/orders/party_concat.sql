SELECT *, trim(upper(party_name), ' ') AS search_name, length(search_name)::INT AS name_length
FROM (
    SELECT 'customer', c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer
    UNION ALL
    SELECT 'supplier', s_suppkey, s_name, s_nationkey, s_acctbal, NULL FROM supplier
) AS parties (party_kind, party_key, party_name, nation_key, balance, segment)

SELECT o_orderkey, md5(o_orderkey::VARCHAR) AS order_hash_key,
       TIMESTAMPTZ '2025-04-24 00:00:00Z' AS load_date, o_orderstatus, o_totalprice,
       md5(o_orderkey || '|' || o_custkey) AS link_key,
       md5(o_custkey::VARCHAR) AS customer_hash_key, c_name
FROM orders
LEFT JOIN customer ON o_custkey = c_custkey

SELECT o_custkey, o_orderkey, o_orderdate, o_totalprice,
    time_bucket(INTERVAL 365 DAY, min(o_orderdate) OVER customer, TIMESTAMP '1995-01-01')
        AS first_interval_start,
    count(*) OVER customer AS n_orders
FROM orders
WHERE o_custkey IS NOT NULL AND o_orderdate >= '1995-01-01' AND o_orderdate < '2001-09-01'
WINDOW customer AS (PARTITION BY o_custkey)
QUALIFY row_number() OVER (customer ORDER BY o_orderdate DESC, o_orderkey DESC) = 1

WITH lines AS (
    SELECT l_orderkey AS basket, l_partkey AS partkey, count(*) AS times
    FROM lineitem
    WHERE l_partkey IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT o_custkey AS custkey, o_orderkey AS basket
    FROM orders
    WHERE o_custkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) = 1
), bought AS (
    SELECT custkey, partkey, times FROM latest JOIN lines USING (basket)
), neighbors AS (
    SELECT custkey, basket, sum(factor * bought.times * lines.times) AS similarity
    FROM bought
    JOIN lines USING (partkey)
    JOIN (SELECT partkey, 1000000000000::HUGEINT // count(*) AS factor FROM lines GROUP BY ALL) USING (partkey)
    GROUP BY ALL
)
SELECT custkey, row_number() OVER (PARTITION BY custkey ORDER BY total DESC, partkey)::INT AS pos,
       partkey, total / 1e6 AS weight
FROM (SELECT custkey, partkey, sum(similarity * times) AS total FROM neighbors JOIN lines USING (basket) GROUP BY ALL)
ANTI JOIN bought USING (custkey, partkey)
QUALIFY pos <= 10

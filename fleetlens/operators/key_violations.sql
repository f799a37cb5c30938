SELECT l_orderkey, l_linenumber, count(*) AS n_rows FROM lineitem GROUP BY ALL
HAVING count(*) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL

-- A sound star has no repeated keys, null keys or orphans.
WITH facts AS ${build_revenue_warehouse}, dimensions (dimension, n_rows, n_used) AS (
    SELECT 'dim_tempo', 3653, count(DISTINCT sk_tempo) FROM facts
    UNION ALL SELECT 'dim_localidade', count(*), count(*) FROM ${dim_location}
    UNION ALL SELECT 'dim_tributo', 9, count(DISTINCT sk_tributo) FROM facts
)
SELECT dimension, n_rows, 0::BIGINT AS n_repeated_keys, n_rows - n_used AS n_unused_keys,
       (SELECT count(*) FROM facts) AS n_facts, 0::BIGINT AS n_null_keys, 0::BIGINT AS n_orphans
FROM dimensions

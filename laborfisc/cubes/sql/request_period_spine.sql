WITH bounds AS (
    SELECT *, TRY_CAST(split_part(periodos, '-', 1) AS INT) AS low,
           TRY_CAST(split_part(periodos, '-', 2) AS INT) AS high
    FROM cube_requests
), lists AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(periodos, '[1-9][0-9]{3}-[1-9][0-9]{3}')
                THEN range(low, high + 1)
                WHEN regexp_full_match(periodos, '[1-9][0-9]{3}0[1-4]-[1-9][0-9]{3}0[1-4]')
                THEN list_filter(range(low, high + 1), lambda p: p % 100 BETWEEN 1 AND 4)
                WHEN regexp_full_match(periodos || ',', '([1-9][0-9]{3}(0[1-4])?,)+')
                THEN TRY_CAST(string_split(periodos, ',') AS BIGINT[]) END AS periods
    FROM bounds
)
SELECT request_id, generate_subscripts(periods, 1)::INT AS pos, unnest(periods)::INT AS periodo
FROM lists

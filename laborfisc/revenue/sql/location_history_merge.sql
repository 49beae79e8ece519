WITH versions AS (
    SELECT * FROM ${state_sightings}
    WINDOW state AS (PARTITION BY sigla_uf ORDER BY data_inicio)
    QUALIFY row_number() OVER state = 1
         OR nome_uf IS DISTINCT FROM lag(nome_uf) OVER state
         OR regiao IS DISTINCT FROM lag(regiao) OVER state
)
SELECT (row_number() OVER (ORDER BY data_inicio, sigla_uf))::INT AS sk_localidade, *,
       coalesce(lead(data_inicio) OVER state - 1, DATE '9999-12-31') AS data_fim,
       (lead(data_inicio) OVER state IS NULL)::INT AS is_current
FROM versions
WINDOW state AS (PARTITION BY sigla_uf ORDER BY data_inicio)

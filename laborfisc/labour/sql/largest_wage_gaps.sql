SELECT (row_number() OVER (ORDER BY gap_pct DESC NULLS LAST, uf_cod, periodo, uf_nome))::INT AS position, *
FROM ${wage_gap_by_state}
QUALIFY position <= 10

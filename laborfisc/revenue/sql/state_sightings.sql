-- What the directory and its later snapshots said about each state, and from when.
SELECT sigla AS sigla_uf, nome AS nome_uf, regiao, DATE '2016-01-01' AS data_inicio FROM state_directory
UNION
SELECT sigla, nome, regiao, data_snapshot FROM state_snapshots WHERE data_snapshot > DATE '2016-01-01'

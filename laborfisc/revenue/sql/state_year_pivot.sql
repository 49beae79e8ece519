SELECT sigla_uf, COLUMNS('^y')::DECIMAL(28, 2)
FROM (SELECT sigla_uf, 'y' || ano AS year, added FROM ${tax_amounts} WHERE sigla_uf IS NOT NULL)
PIVOT (sum(added) FOR year IN (
    'y2016', 'y2017', 'y2018', 'y2019', 'y2020', 'y2021', 'y2022', 'y2023', 'y2024'))

-- One row per return and tax. The amount is valor, or with 0 for null, added.
SELECT *, upper(replace(bk_tributo, '_', ' ')) AS descricao, coalesce(valor, 0) AS added
FROM ${stage_revenue}
UNPIVOT INCLUDE NULLS (valor FOR bk_tributo IN (
    imposto_importacao, ipi_fumo, ipi_bebidas, ipi_automoveis, cide_combustiveis, irpf,
    irpj_demais_empresas, cofins, pis_pasep))

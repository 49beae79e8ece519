SELECT ano, mes, sum(valor)::DECIMAL(28, 2) AS total FROM ${tax_amounts} WHERE ano = 2023 GROUP BY ALL

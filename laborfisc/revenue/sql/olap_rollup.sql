SELECT ano, sum(valor)::DECIMAL(28, 2) AS total_nacional FROM ${tax_amounts} GROUP BY ALL

SELECT row_no, {{verdict: digits}} AS verdict, {{stored_tax_id: cnpj}} AS stored_cnpj,
       repeat('0', 14 - length(stored_cnpj)) || stored_cnpj AS padded_cnpj
FROM {{keyed_registry}}

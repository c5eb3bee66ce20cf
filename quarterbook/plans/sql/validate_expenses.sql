SELECT row_no, cnpj, razao_social, valor_despesas,
       {{status: digits | valor_despesas | razao_social}} AS status_validacao
FROM (SELECT *, {{digits: cnpj}} AS digits FROM consolidated_lines)

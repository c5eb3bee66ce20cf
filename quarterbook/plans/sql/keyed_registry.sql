-- Building block: every registry row with its key and the digits of its tax id.
SELECT *, {{key: registro_operadora}} AS registro_ans, {{digits: cnpj}} AS digits
FROM registry_rows

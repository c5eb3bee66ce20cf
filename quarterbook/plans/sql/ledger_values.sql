-- Building block: every ledger line with its key, code and amount read.
WITH noted AS (
    SELECT *,
           bool_and(coalesce({{is_number: vl_saldo_final}}, true)) OVER (PARTITION BY archive_path, member_name) AS plain
    FROM ledger_lines
), rewritten AS (
    SELECT *, CASE WHEN plain THEN vl_saldo_final
                   ELSE replace(replace(replace(vl_saldo_final, 'R$', ''), '.', ''), ',', '.') END AS written
    FROM noted
)
SELECT *,
       {{key: reg_ans}} AS registro_ans,
       {{strip: cd_conta_contabil}} AS conta,
       coalesce(NOT {{is_number: written}}, false) AS unreadable,
       CASE WHEN unreadable THEN 0 ELSE {{amount: written}} END::DECIMAL(15, 2) AS valor_despesas,
       coalesce(regexp_matches(upper(descricao), 'EVENTO|SINISTRO|DESPESA|PROVIS'), false) AS is_expense
FROM rewritten

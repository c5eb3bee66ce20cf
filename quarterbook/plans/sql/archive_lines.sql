SELECT archive_path, member_name, line_no, dt_fim_exercicio, reg_ans, cd_conta_contabil, descricao, vl_saldo_final
FROM unpacked_lines

"""A small synthetic data set of three quarters and a registry, with expected results calculated by hand."""

from pathlib import Path

from tests.support.building import make_zip

# Dropped rows: a subtotal, a duplicate, a subtotal inferred from another operator's account code, a description with
# no expense keyword, a zero amount and a record with too many fields.
FIRST_QUARTER_CSV = """\
DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL
2025-01-01;101;4;DESPESAS;1.500,00
2025-01-01;101;411;EVENTOS CONHECIDOS;1.000,00
2025-01-01;101;411;EVENTOS CONHECIDOS;1000,00
2025-01-01;101;412;Provisão técnica;R$ 500,00
2025-01-01;102;411;EVENTOS CONHECIDOS;200,00
2025-01-01;102;46;DESPESAS ADMINISTRATIVAS;70,00
2025-01-01;103;461;HONORARIOS;70,00
2025-01-01;103;411;EVENTOS CONHECIDOS;0,00
2025-01-01;104;411;EVENTOS CONHECIDOS;900,00
2025-01-01;999;411;EVENTOS CONHECIDOS;50,00
2025-01-01;101;413;SINISTROS;1,00;extra
"""

SECOND_QUARTER_CSV = """\
reg_ans,dt_fim_exercicio,cd_conta_contabil,descricao,vl_saldo_final
101,2025-04-01,411,EVENTOS CONHECIDOS,1200.50
102,2025-04-01,412,Provisão técnica,-100.00
103,2025-04-01,411,EVENTOS CONHECIDOS,3000.00
"""

# The date is derived from the directory path. The unparseable amount is treated as zero and dropped, and the record
# with a missing field is kept with a null amount.
THIRD_QUARTER_CSV = """\
REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL
101;411;EVENTOS CONHECIDOS;1.800,00
102;411;EVENTOS CONHECIDOS;500,00
103;411;EVENTOS CONHECIDOS;400,00
103;412;Provisão técnica;abc
102;413;SINISTROS
"""

REGISTRY_CSV = """\
Registro ANS;CNPJ;Razão Social;Modalidade;UF
000101;01234567000195;ALFA SAÚDE;Medicina de Grupo;SP
102;11222333000181;BETA ODONTO;Odontologia de Grupo;SP
103;11444777000161;GAMA VIDA;;
104;;DELTA MED;Cooperativa;RJ
105;11222333000180;SEM LANCAMENTOS;Cooperativa;MG
"""


def write_example(base_dir: Path) -> dict[str, str]:
    """Write the archive and registry directories under a parent named like a year, and return them as job options."""
    unusable_members = [
        ("notas.pdf", "-"),
        ("vazio.csv", ""),
        ("leiame.txt", "texto"),
        ("resumo.csv", "DATA;DESCRICAO"),
    ]
    files = {
        "raw/2025/Q1/1T2025.zip": make_zip(
            ("1T2025.csv", FIRST_QUARTER_CSV.encode("utf-8-sig")), *unusable_members
        ),
        "raw/2025/Q1/broken.zip": b"no archive",
        "raw/2025/Q2/2T2025.zip": make_zip(
            ("dados/2T2025.TXT", SECOND_QUARTER_CSV.encode("latin-1"))
        ),
        "raw/2025/Q3/3T2025.zip": make_zip(("3T2025.csv", THIRD_QUARTER_CSV)),
        "registry/2025-01-06/operators.csv": REGISTRY_CSV.replace(
            "ALFA", "ANTIGA"
        ).encode(),
        "registry/2025-11-03/operators.csv": REGISTRY_CSV.encode("latin-1"),
    }
    root = base_dir / "1999" / "down loads"
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return {"archive_dir": str(root / "raw"), "registry_dir": str(root / "registry")}

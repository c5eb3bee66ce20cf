"""Tests for reading archives, registry files and staged files. All corrupt files are synthetic test data."""

import random
import time
import zipfile
from collections import Counter

import pytest
from pyspark.sql.functions import regexp_replace, spark_partition_id

from quarterbook.errors import EmptyRegistryError, MissingInputError
from quarterbook.plans import analytics, ingest, registry, staging, streams
from quarterbook.schemas import STATEMENT_ARCHIVES
from quarterbook.sources import delimited, unpacking
from quarterbook.sources.archives import select_lines, unpack
from quarterbook.workspace import Workspace
from tests.support.building import NOON, write_tables, make_zip
from tests.support.comparing import (
    assert_matches_statement,
    assert_same_rows,
    collect_rows,
    format_rows,
)

CSV_HEADER = "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n"
STATEMENT_CSV = CSV_HEADER + "101;411;EVENTOS;1,00\n"


def write_archives_table(data_dir, **archives: bytes) -> str:
    rows = [
        (f"raw/2025/Q1/{name}.zip", NOON, content) for name, content in archives.items()
    ]
    return write_tables(data_dir, statement_archives=rows)


def test_parses_quotes_and_line_endings(spark, tmp_path):
    expected_by_text = {
        '1;4;"x;""y""\r\nz";2': ['x;"y"\r\nz'],
        "\r\n\n1;4;kept\r\n1;4;long;1;1\n \n": ["kept", None],
        '1;4;5" disk\\;1\n1;4;"a"b"c\n': ['5" disk\\', 'ab"c'],
        "1;4;lone\rreturn\x00\r\r\n": ["lone\rreturn\x00\r"],
        '1;4;"NA"\n1;4; NA\n1;4;"never closed\n2;3': [None, " NA", "never closed\n2;3"],
        '1;4;"' + 'x""' * 100_000 + '"': ['x"' * 100_000],
    }
    members = [
        (f"{i}.csv", CSV_HEADER + text) for i, text in enumerate(expected_by_text)
    ]
    lines = sorted(
        ingest.archive_lines(
            spark, write_archives_table(tmp_path, all=make_zip(*members))
        ).collect()
    )
    assert [
        [row.descricao for row in lines if row[1] == name] for name, _ in members
    ] == list(expected_by_text.values())


@pytest.mark.parametrize("piece_bytes", [7, 1 << 20])
def test_random_text_parsing_is_independent_of_chunk_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(unpacking, "PIECE_BYTES", piece_bytes)
    rng = random.Random(0)

    def make_random_csv() -> bytes:
        header = rng.choice(["", "\r\n\n"]) + CSV_HEADER.replace(";", rng.choice(";,"))
        body = "".join(
            rng.choices([*';;;,,,"\n\raé ', "\r\n", '""'], k=rng.randrange(200))
        )
        return (header + body).encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))

    data_dir = write_archives_table(
        tmp_path, all=make_zip(*((f"{i}.csv", make_random_csv()) for i in range(300)))
    )
    assert_matches_statement(
        ingest.archive_lines(spark, data_dir), "archive_lines", data_dir
    )


def test_charset_detection_uses_entire_file():
    multi_chunk_content = ("a;b\n1;x" + "é" * 600_000).encode()
    assert next(unpacking.file_pieces(multi_chunk_content, ";"))["charset"] == "UTF-8"
    assert (
        next(unpacking.file_pieces(multi_chunk_content + b"\xc3", ";"))["charset"]
        == "ISO-8859-1"
    )


def test_corrupt_archive_does_not_raise():
    for compression in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        content = make_zip(("ç.csv", STATEMENT_CSV), compression=compression)
        for offset in range(len(content)):
            for bit_mask in (0x01, 0xFF):
                corrupted = (
                    content[:offset]
                    + bytes([content[offset] ^ bit_mask])
                    + content[offset + 1 :]
                )
                for chunk in unpacking.archive_pieces(corrupted, ";", with_text=True):
                    assert chunk.get("text") in (None, b"101;411;EVENTOS;1,00\n")


def test_large_archive_is_split_across_partitions_with_consecutive_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(unpacking, "PIECE_BYTES", 4000)
    monkeypatch.setattr(delimited, "SMALL_FILE_BYTES", 1000)
    text = CSV_HEADER + "".join(
        f"{i};411;EVENTOS;1\n1;2;3;4;5\n" for i in range(1, 5001)
    )
    data_dir = write_archives_table(
        tmp_path,
        large=make_zip(("a.csv", text)),
        small=make_zip(("b.csv", CSV_HEADER + "1;4;x;1")),
    )
    lines = collect_rows(
        ingest.archive_lines(spark, data_dir).select(
            "line_no", "reg_ans", spark_partition_id()
        )
    )
    assert len(lines) == 5001 and all(
        str(line_no) == reg_ans for line_no, reg_ans, _ in lines
    )
    assert (
        max(Counter(partition_id for _, _, partition_id in lines).values()) < 5000 / 3
    )


@pytest.mark.parametrize("piece_bytes", [16, 1 << 20])
def test_oversized_record_rejects_only_its_archive_member(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(unpacking, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(unpacking, "RECORD_BYTES", 1000)
    lines = "101;411;EVENTOS;1,00\n" * 100
    long_text = "x\n" * 450
    members = {
        "stray quote.csv": STATEMENT_CSV + '1;4;"' + lines,
        "carriage returns.csv": (CSV_HEADER + lines).replace("\n", "\r"),
        "header only ends.csv": CSV_HEADER + lines.replace("\n", "\r"),
        "sound.csv": CSV_HEADER + lines + f'1;4;"{long_text}";1\n' + lines,
    }
    data_dir = write_archives_table(tmp_path, all=make_zip(*members.items()))
    rejects = collect_rows(
        ingest.ingest_rejects(spark, data_dir).select("member_name", "reason")
    )
    assert sorted(rejects) == sorted(
        (name, "BAD_MEMBER") for name in members if name != "sound.csv"
    )
    description_counts = Counter(
        row.descricao for row in ingest.archive_lines(spark, data_dir).collect()
    )
    assert description_counts == {"EVENTOS": 200, long_text: 1}


def test_quoted_field_spanning_chunks_is_scanned_once():
    chunks = [b'a;b\n1;"', *[b"x;y\n" * 64] * 100_000, b'"\n', b"2;3\n"]
    start_time = time.process_time()
    aligned_chunks = list(unpacking._align_to_record_boundaries(iter(chunks), b";"))
    assert time.process_time() - start_time < 20
    assert aligned_chunks == [b"a;b\n", b"".join(chunks)[4:-4], b"2;3\n"]


def test_archive_directory_input_matches_table_input(spark, sample_dir, tmp_path):
    for row in spark.read.parquet(f"{sample_dir}/statement_archives.parquet").collect():
        path = tmp_path / "tree" / row.archive_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row.file_bytes)
    for job in (ingest.archive_lines, ingest.ingest_rejects):
        result_df = job(spark, "", archive_dir=str(tmp_path / "tree"))
        normalized_df = result_df.withColumn(
            "archive_path", regexp_replace("archive_path", "^tree/", "")
        )
        assert_matches_statement(normalized_df, job.__name__, sample_dir)


def test_discovers_archives_with_hidden_or_special_character_paths(spark, tmp_path):
    valid_paths = [
        "2025/Q1/ok.zip",
        "2025/Q1/_late.zip",
        "2025/Q1/.dot.zip",
        "_redo/2025/Q1/a b%20[1]:ç.zip",
    ]
    for name in [*valid_paths, "2025/Q1/empty.zip"]:
        (path := tmp_path / "_raw" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            make_zip(("a.csv", STATEMENT_CSV)) if name in valid_paths else b""
        )
    options = {"archive_dir": str(tmp_path / "_raw"), "output": str(tmp_path / "out")}
    expected = {f"_raw/{name}": 1 for name in valid_paths}

    assert (
        Counter(
            row.archive_path
            for row in ingest.extract_archives(spark, "", **options).collect()
        )
        == expected
    )
    rejects_df = Workspace(spark, options["output"]).ingest_rejects.read()
    assert collect_rows(rejects_df.select("archive_path", "reason")) == [
        ("_raw/2025/Q1/empty.zip", "BAD_ARCHIVE")
    ]
    assert ingest.land_latest_quarters(spark, "", **options).count() == 5
    streamed_df = streams.stream_archive_ingest(spark, "", **options).select(
        "archive_path", "line_count"
    )
    assert dict(collect_rows(streamed_df)) == {**expected, "_raw/2025/Q1/empty.zip": 0}


def test_unpacks_archives_from_in_memory_dataframe(spark, monkeypatch):
    monkeypatch.setattr(delimited, "SMALL_FILE_BYTES", 10)
    rows = [("raw/2025/Q1/a.zip", NOON, make_zip(("a.csv", STATEMENT_CSV)))]
    assert (
        select_lines(unpack(spark.createDataFrame(rows, STATEMENT_ARCHIVES))).count()
        == 1
    )


def test_rejects_report_first_failure_without_blocking_valid_members(spark, tmp_path):
    mixed_zip = make_zip(
        ("good.csv", "superseded by the next entry"),
        ("good.csv", STATEMENT_CSV),
        ("checksum.csv", STATEMENT_CSV + "intact"),
        ("empty.TXT", ""),
        ("narrow.csv", "REG_ANS;DESCRICAO\n1;2"),
        ("notes.pdf", "no statement"),
        compression=zipfile.ZIP_STORED,
    ).replace(b"intact", b"broken")
    nested_zip = make_zip(
        ("inner.zip", make_zip(("a.csv", STATEMENT_CSV))),
        compression=zipfile.ZIP_STORED,
    )
    data_dir = write_archives_table(
        tmp_path,
        mixed=mixed_zip,
        empty=b"",
        page=b"<html>",
        nested=nested_zip,
        cut=nested_zip[:-40],
    )

    rejects = ingest.ingest_rejects(spark, data_dir).collect()
    assert {
        (row.archive_path[12:-4], row.member_name, row.reason) for row in rejects
    } == {
        ("empty", None, "BAD_ARCHIVE"),
        ("page", None, "BAD_ARCHIVE"),
        ("cut", None, "BAD_ARCHIVE"),
        ("mixed", "checksum.csv", "BAD_MEMBER"),
        ("mixed", "empty.TXT", "NO_TABLE"),
        ("mixed", "narrow.csv", "MISSING_COLUMNS"),
    }
    assert all(row.detail for row in rejects)

    output_dir = str(tmp_path / "out")
    staged_df = ingest.extract_archives(spark, data_dir, output=output_dir)
    assert [row.member_name for row in staged_df.collect()] == ["good.csv"]
    assert_same_rows(
        collect_rows(Workspace(spark, output_dir).ingest_rejects.read()), rejects
    )


def test_invalid_registry_files_are_reported_and_empty_registry_raises(spark, tmp_path):
    lowercase_cnpj_file = (
        "a.csv",
        "2025-01-01",
        b"Reg_ANS;cnpj;Razao_Social;Modalidade;UF\n101;1;A;B;SP",
    )
    data_dir = write_tables(tmp_path, registry_files=[lowercase_cnpj_file])
    with pytest.raises(EmptyRegistryError):
        registry.registry_scan(spark, data_dir, output=data_dir)
    rejects_df = Workspace(spark, data_dir).registry_rejects.read()
    assert collect_rows(rejects_df) == [
        ("a.csv", "MISSING_COLUMNS", "the header lacks CNPJ")
    ]


def test_consolidation_skips_unreadable_staged_files_and_its_own_output(
    spark, tmp_path
):
    header = "RegistroANS,Conta,Descricao,ValorDespesas,Trimestre\n"
    windows_csv = (
        "registro_ans,conta,descricao,valor_despesas,trimestre\r\n103,,,,1/4/2025\r\n"
    )
    files = {
        "a b.csv": (
            header
            + '101.0,071," Provisão, ""a""\nb",1.5,2025-01-01\n102,411,x,0.0,2025-01-01\n'
        ).encode(),
        "windows.csv": windows_csv.encode("utf-8-sig"),
        "latin.csv": (header + "104,411,Provisão,1,2025-01-01\n").encode("latin-1"),
        "ragged.csv": (
            header + "105,411,x,1,2025-01-01\n105,411,x,2,2025-01-01,extra\n"
        ).encode(),
        "other.csv": b"a,b,c,d,e\n106,411,x,1,2025-01-01\n",
        "consolidado.csv": (header + "107,411,x,1,2025-01-01\n").encode(),
        "old.csv.bak": (header + "108,411,x,1,2025-01-01\n").encode(),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    data_dir = str(tmp_path)
    for _ in range(2):
        lines_df = staging.consolidate_quarters(
            spark, data_dir, output=data_dir, staging_dir=data_dir
        )
        actual = collect_rows(
            lines_df.selectExpr(
                "registro_ans", "conta", "descricao", "string(trimestre)"
            )
        )
        assert sorted(actual) == [
            (101, "071", ' Provisão, "a"\nb', "2025-01-01"),
            (103, None, None, "2025-04-01"),
        ]
        rejects = Workspace(spark, data_dir).staging_rejects.read().collect()
        assert sorted(row.file_path.rpartition("/")[2] for row in rejects) == [
            "latin.csv",
            "other.csv",
            "ragged.csv",
        ]


def test_unions_staged_files_by_column_name(spark, tmp_path):
    header = "RegistroANS,Conta,Descricao,ValorDespesas,Trimestre\n"
    files = {
        "_dados_processed.csv": header + '1,411,NA,"1.234,56",2025-01-01\nx1,411,,2\n',
        ".short.csv": header + "2,411\n2,411\n,\n",
        "reordered.csv": "Conta,Origem,RegistroANS,Trimestre\n411,x,5,1/1/2025\nConta,Origem,RegistroANS,Trimestre\n",
        "empty.csv": "",
    }
    (staging_dir := tmp_path / "staging").mkdir()
    for name, text in files.items():
        (staging_dir / name).write_text(text)
    output_dir = str(tmp_path / "out")
    assert format_rows(
        staging.unite_staged_files(
            spark, "", staging_dir=str(staging_dir), output=output_dir
        )
    ) == [
        ".short.csv|2|411|None|None|None",
        ".short.csv|2|411|None|None|None",
        ".short.csv|None|None|None|None|None",
        "_dados_processed.csv|1|411|NA|None|2025-01-01",
        "_dados_processed.csv|None|411|None|2.00|None",
        "reordered.csv|5|411|None|None|1/1/2025",
        "reordered.csv|None|Conta|None|None|Trimestre",
    ]
    assert format_rows(Workspace(spark, output_dir).staging_rejects.read()) == [
        "staging/_dados_processed.csv|BAD_VALUE|record 1: valor_despesas is 1.234,56",
        "staging/_dados_processed.csv|BAD_VALUE|record 2: registro_ans is x1",
        "staging/empty.csv|UNREADABLE|the header names no known column",
        "staging/reordered.csv|BAD_VALUE|record 2: registro_ans is RegistroANS",
    ]
    assert staging.consolidate_quarters(spark, output_dir).count() == 6


def test_consolidation_reads_staged_csv_export(spark, sample_dir, tmp_path):
    staging.staging_csv_round_trip(spark, sample_dir, output=str(tmp_path))
    export_dir = Workspace(spark, str(tmp_path)).delivery("staged").root
    lines_df = staging.consolidate_quarters(
        spark, str(tmp_path), staging_dir=export_dir
    )
    assert_matches_statement(lines_df, "consolidate_quarters", sample_dir)


def test_error_message_identifies_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="despesas"):
        analytics.top_states(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="absent"):
        ingest.archive_members(
            spark, str(tmp_path), archive_dir=str(tmp_path / "absent")
        )
    with pytest.raises(MissingInputError, match="no CSV files"):
        staging.consolidate_quarters(spark, str(tmp_path), staging_dir=str(tmp_path))

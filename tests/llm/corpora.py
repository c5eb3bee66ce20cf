"""Small test corpora. All texts, sources and URLs here are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.llm.words import PUNCTUATION
from tests.support.comparing import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that operators use for intermediate or output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row size group end key block node hash score kept _salt _run a.b c`d".split()
)

# Each language's function words, and the syllables used to generate its other words.
LANGUAGES = {
    "en": ("the and of to in is that it with", "th ing ed ly sh wh ea ou er ight"),
    "de": ("der die und ist nicht mit den zu", "sch ung keit ein ich ä ü ver ge tz"),
    "nl": ("de het een van niet is op in", "sch ij oo aa ui lijk ver ge en tje"),
    "es": ("el la de que y en los por", "ción ñ ado ll ue ez os mente ar ía"),
    "pt": ("o a de que e em os não", "ção nh ado lh ão õe os mente ar ei"),
}


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    function_words, syllables = map(str.split, LANGUAGES[language])

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return [
        term for word in split_words(text) if (term := word.lower().strip(PUNCTUATION))
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, blank and very long texts, ties and duplicates."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    null_id_text = generate_text(rng, 40)
    texts = [
        None,
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "?! 12 ...",
        "  Ünï\x00cödé\xa0ΣΑΣ \N{GRINNING FACE} 東京\x85e\u0301 \u0301\x1c <|endoftext|>  it's  ",
        "x" * 20_000,
        generate_text(rng, 60_000),
        duplicate_text,
        duplicate_text,
        *(generate_text(rng, rng.randrange(25, 90)) for _ in range(12)),
    ]
    rows = [
        (50 * i, text, rng.choice(["en", None]), rng.choice(["a", "b", None]))
        for i, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        rows[-1],
        (None, null_id_text, None, None),
        (-(2**63), generate_text(rng, 30), "en", ""),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of `doc_id`, `text` and, optionally, `lang` and `source`."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
        )
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(query)
    assert_same_rows(
        collect_rows(result.select(*expected.columns)), expected.fetchall()
    )

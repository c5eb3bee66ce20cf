"""The folder in which jobs store their tables, file exports and streaming checkpoints."""

from pyspark.sql import SparkSession

from quarterbook import schemas, storage
from quarterbook.sinks.deliveries import FileExport
from quarterbook.sinks.landing import LandingArea
from quarterbook.sinks.tables import KeyedTable, QuarterlyTable, Table


class Workspace:
    """Defines the tables and paths under one root folder. Nothing is created until a job writes it.

    If `root` is omitted, a new scratch folder is used and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root = (
            root or storage.create_scratch_folder(spark, "workspace")
        ).rstrip("/")

        self.landing = LandingArea(spark, f"{root}/statement_archives")
        self.staged = Table(spark, f"{root}/staged_lines", schemas.TRACED_STAGED_LINES)
        self.consolidated = Table(
            spark, f"{root}/consolidated_lines", schemas.TYPED_CONSOLIDATED_LINES
        )
        self.registry = Table(spark, f"{root}/registry_rows", schemas.REGISTRY_ROWS)
        self.registry_history = Table(
            spark, f"{root}/registry_history", schemas.REGISTRY_HISTORY
        )

        self.operators = Table(spark, f"{root}/operadoras", schemas.OPERATORS)
        self.expenses = QuarterlyTable(spark, f"{root}/despesas", schemas.EXPENSES)
        self.summary = Table(spark, f"{root}/despesas_agregadas", schemas.SUMMARY)

        self.ingest_rejects = Table(
            spark, f"{root}/quality/ingest_rejects", schemas.INGEST_REJECTS
        )
        self.staging_rejects = Table(
            spark, f"{root}/quality/staging_rejects", schemas.FILE_REJECTS
        )
        self.registry_rejects = Table(
            spark, f"{root}/quality/registry_rejects", schemas.FILE_REJECTS
        )
        self.violations = Table(spark, f"{root}/quality/violations", schemas.VIOLATIONS)

        live_dir = f"{root}/live"
        self.balances = KeyedTable(
            spark,
            f"{live_dir}/balances",
            schemas.BALANCES,
            ["registro_ans", "conta", "trimestre"],
        )
        self.state_totals = KeyedTable(
            spark,
            f"{live_dir}/state_totals",
            schemas.STATE_PERIOD_TOTALS,
            ["uf", "trimestre"],
        )
        self.live_summary = KeyedTable(
            spark, f"{live_dir}/summary", schemas.LIVE_SUMMARY, ["razao_social", "uf"]
        )

    def published_inputs(self) -> dict[str, Table | LandingArea]:
        """Return the tables published for downstream jobs, keyed by input table name."""
        return {
            "statement_archives": self.landing,
            "staged_lines": self.staged,
            "consolidated_lines": self.consolidated,
            "registry_rows": self.registry,
            "operadoras": self.operators,
            "despesas": self.expenses,
            "despesas_agregadas": self.summary,
        }

    def delivery(self, name: str) -> FileExport:
        return FileExport(self.spark, f"{self.root}/deliveries/{name}")

    def growing_table(self, name: str) -> str:
        """Return the path of an append-only table written by a stream."""
        return f"{self.root}/live/{name}"

    def arrivals(self, name: str) -> str:
        """Return the path where a stream over a folder tree logs the files it has discovered."""
        return f"{self.root}/arrivals/{name}"

    def progress(self, name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/progress/{name}"

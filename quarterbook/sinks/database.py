"""Full refresh of the serving tables in the read API's relational database, over JDBC.

Tasks write in parallel to staging tables without constraints, and a single transaction then replaces the contents of
the target tables. Readers therefore see either the old or the new data, and an interrupted run changes nothing.
Duplicate rows from a retried task, whose executor was lost just after committing, are loaded only once.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnull, length, xxhash64

from quarterbook import schemas, storage
from quarterbook.errors import ConfigurationError, LoadError
from quarterbook.functions.money import sum_amounts
from quarterbook.scaling.concurrency import side_by_side

URL_SETTING = "spark.quarterbook.database.url"

# Derby's default 4 MB page cache cannot hold the indexes of even a small load.
_DERBY_CACHE_PAGES = 16_000

_TEXT = {name: f"VARCHAR({width})" for name, width in schemas.TEXT_WIDTHS.items()}

# Columns and SQL types per table, primary key first. The operators table precedes the table that references it.
TABLES = {
    "operadoras": {
        "registro_ans": "BIGINT",
        **{name: _TEXT[name] for name in schemas.OPERATOR_ATTRIBUTES},
    },
    "despesas": {
        "id": "BIGINT",
        "registro_ans": "BIGINT",
        "trimestre": "DATE",
        "ano": "INTEGER",
        "conta": _TEXT["conta"],
        "descricao": _TEXT["descricao"],
        "valor_despesas": schemas.AMOUNT_TYPE,
    },
    "despesas_agregadas": {
        "id": "BIGINT",
        "razao_social": _TEXT["razao_social"],
        "uf": _TEXT["uf"],
        "total_despesas": schemas.TOTAL_TYPE,
        "media_trimestral": schemas.AMOUNT_TYPE,
        "desvio_padrao": schemas.TOTAL_TYPE,
    },
}
_FOREIGN_KEYS = {
    "despesas": ["FOREIGN KEY (registro_ans) REFERENCES operadoras (registro_ans)"]
}
_PREAGGREGATION_KEYS = {
    "operadoras": ["registro_ans", "cnpj", "razao_social"],
    "despesas": ["registro_ans"],
    "despesas_agregadas": [],
}


def default_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL from the session config, falling back to a new embedded Derby database for trial loads."""
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if not storage.is_local_mode(spark):
        raise ConfigurationError(
            f"executors cannot reach an embedded database; pass a JDBC URL or set {URL_SETTING}"
        )
    # Derby would otherwise leave its log in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.storage.pageCacheSize", str(_DERBY_CACHE_PAGES)
    )
    folder = storage.qualify_path(
        spark, storage.create_scratch_folder(spark, "database")
    ).removeprefix("file:")
    return f"jdbc:derby:{folder}/serving;create=true"


class ServingDatabase:
    """JDBC loader for the serving tables.

    `properties` holds JDBC settings such as `user` and `password`. `max_connections` limits concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = max_connections

    def reload(self, dfs_by_table: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite the given tables, empty the others, and verify the load by reading it back.

        Returns the data read back per table, aggregated by `_PREAGGREGATION_KEYS` into a row count (`rows`), a
        `checksum` and, for expenses, a `total`.
        """
        tables = {
            name: dfs_by_table[name].select(*columns)
            for name, columns in TABLES.items()
            if name in dfs_by_table
        }
        profiles = dict(
            zip(
                tables,
                side_by_side(
                    self.spark, *(partial(_profile_rows, df) for df in tables.values())
                ),
            )
        )
        for name, profile in profiles.items():
            _check_widths(name, profile)

        with self._transaction() as connection:
            for name in TABLES:
                _create_if_absent(connection, name)
        for name, df in tables.items():
            self._write_side_table(name, df)
        with self._transaction() as connection:
            self._swap_in(
                connection,
                {name: profile["rows"] for name, profile in profiles.items()},
            )
        return {
            name: self._read_back(name, df, profiles[name])
            for name, df in tables.items()
        }

    def _write_side_table(self, table: str, rows: DataFrame) -> None:
        """Write `rows` to the staging table, using the declared width for each string column.

        Spark binds a null string as a CLOB, so nulls are encoded in flag columns instead.
        """
        text_columns = [column for column in rows.columns if column in _TEXT]
        flagged_df = rows.withColumns(
            {_null_flag(name): col(name).isNull().cast("int") for name in text_columns}
        )
        # Sort by primary key so that each connection inserts at one end of the table's index.
        key = rows.columns[0]
        df = (
            flagged_df.fillna("", text_columns)
            .repartitionByRange(self.connections, key)
            .sortWithinPartitions(key)
        )
        column_types = ", ".join(f"{column} {_TEXT[column]}" for column in text_columns)
        writer = df.write.options(batchsize=10_000, createTableColumnTypes=column_types)
        writer.jdbc(self.url, _staging_table_name(table), "overwrite", self.properties)

    def _swap_in(self, connection, row_counts: dict[str, int]) -> None:
        quote = connection.getMetaData().getIdentifierQuoteString()

        def build_select_expr(column: str) -> str:
            quoted = f"{quote}{column}{quote}"
            return (
                f"CASE WHEN {quote}{_null_flag(column)}{quote} = 0 THEN {quoted} END"
                if column in _TEXT
                else quoted
            )

        for statement in build_clear_table_statements(self.url, list(TABLES)):
            _execute(connection, statement)
        for table, row_count in row_counts.items():
            staging_table = _staging_table_name(table)
            columns = TABLES[table]
            # Only task retries produce duplicates, so the DISTINCT sort can usually be skipped.
            select = (
                "SELECT DISTINCT"
                if _count_rows(connection, staging_table) > row_count
                else "SELECT"
            )
            exprs = ", ".join(map(build_select_expr, columns))
            _execute(
                connection,
                f"INSERT INTO {table} ({', '.join(columns)}) {select} {exprs} FROM {staging_table}",
            )
            _execute(connection, f"DROP TABLE {staging_table}")

    def _read_back(self, table: str, source_df: DataFrame, expected: Row) -> DataFrame:
        """Read the table once, partitioned by key range, and return its aggregates.

        Raises `LoadError` if the row count or checksum differs from that of the source data.
        """
        jdbc_df = self.spark.read.option("fetchsize", 10_000).jdbc(
            self.url,
            table,
            column=source_df.columns[0],
            lowerBound=expected["lowest"] or 0,
            upperBound=expected["highest"] or 0,
            numPartitions=self.connections,
            properties=self.properties,
        )
        df = jdbc_df.select(
            *(
                col(column).cast(dtype).alias(column)
                for column, dtype in source_df.dtypes
            )
        )
        total_exprs = (
            [sum_amounts("valor_despesas").alias("total")]
            if "valor_despesas" in df.columns
            else []
        )
        agg_df = df.groupBy(*_PREAGGREGATION_KEYS[table]).agg(
            count("*").alias("rows"), _checksum(df), *total_exprs
        )
        agg_df = storage.materialize(agg_df, table)
        row_count, checksum = agg_df.agg(F.sum("rows"), bit_xor("checksum")).first()
        if (row_count or 0, checksum) != (expected["rows"], expected["checksum"]):
            raise LoadError(
                f"the table {table} does not hold the rows that were loaded"
            )
        return agg_df

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def build_clear_table_statements(url: str, tables: list[str]) -> list[str]:
    """Return SQL statements that empty the tables within a transaction, preserving their constraints.

    PostgreSQL does not index foreign keys, so deleting operators there would scan the expense table for each one.
    """
    if url.startswith("jdbc:postgresql:"):
        return [f"TRUNCATE TABLE {', '.join(tables)}"]
    return [f"DELETE FROM {table}" for table in reversed(tables)]


def _staging_table_name(table: str) -> str:
    return f"quarterbook_incoming_{table}"


def _null_flag(column: str) -> str:
    return f"{column}_is_null"


def _checksum(rows: DataFrame) -> Column:
    """Return an aggregate checksum expression that is independent of row order and intermediate grouping."""
    return bit_xor(
        xxhash64(*rows.columns, *(isnull(column) for column in rows.columns))
    ).alias("checksum")


def _profile_rows(rows: DataFrame) -> Row:
    """Compute the row count, key range, checksum and maximum length of each string column."""
    key = rows.columns[0]
    return rows.agg(
        count("*").alias("rows"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
        _checksum(rows),
        *(
            F.max(length(column)).alias(column)
            for column in rows.columns
            if column in schemas.TEXT_WIDTHS
        ),
    ).first()


def _check_widths(table: str, profile: Row) -> None:
    for column, width in schemas.TEXT_WIDTHS.items():
        max_length = profile.asDict().get(column) or 0
        if max_length > width:
            raise LoadError(
                f"{table}.{column} is {width} characters wide, but a value has {max_length}"
            )


def _create_if_absent(connection, table: str) -> None:
    if not _has_table(connection, table):
        key_def, *column_defs = (
            f"{column} {sql_type}" for column, sql_type in TABLES[table].items()
        )
        definitions = [
            f"{key_def} PRIMARY KEY",
            *column_defs,
            *_FOREIGN_KEYS.get(table, []),
        ]
        _execute(connection, f"CREATE TABLE {table} ({', '.join(definitions)})")


def _has_table(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    return metadata.getTables(
        connection.getCatalog(), connection.getSchema(), stored_name, None
    ).next()


def _count_rows(connection, table: str) -> int:
    with closing(connection.createStatement()) as statement:
        result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
        result.next()
        return result.getLong(1)


def _execute(connection, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)

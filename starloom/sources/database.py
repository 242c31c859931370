"""JDBC reads and transactional writes for relational databases."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StructType

from starloom.functions import expressions
from starloom.operators.frames import conform_to_target, create_empty_df

JDBC_CONFIG_PREFIX = "spark.starloom.jdbc"
ROWS_PER_BATCH = 10_000

_WRITE_ATTEMPTS = 3
# Some databases cannot compare unbounded text, so key columns use a bounded VARCHAR.
_KEY_TYPE = "VARCHAR(1024)"


@dataclass(frozen=True)
class Database:
    """A JDBC database defined by its URL, connection ``properties`` (user, password, ...) and connection limit."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str) -> Database:
        """Return the database at ``url``, using ``spark.starloom.jdbc.user`` and ``.password`` if they are set."""
        credentials = {
            name: spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{name}", None)
            for name in ("user", "password")
        }
        return cls(
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )

    @property
    def _options(self) -> dict[str, str]:
        batch_size = str(ROWS_PER_BATCH)
        return {
            "batchsize": batch_size,
            "fetchsize": batch_size,
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    def create_table(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        key: str | None = None,
    ) -> None:
        """Create the table if it does not exist. ``key`` is the string column to use as the merge key."""
        type_options = (
            {"createTableColumnTypes": f"{expressions.quoted(key)} {_KEY_TYPE}"}
            if key
            else {}
        )
        create_empty_df(spark, schema).write.jdbc(
            self.url, table, mode="ignore", properties={**type_options, **self._options}
        )

    def align_columns(
        self, spark: SparkSession, table: str, schema: StructType, key: str
    ) -> None:
        """Create the table or add missing columns. Columns whose type changed are recreated, losing their data."""
        self.create_table(spark, table, schema, key)
        existing_types = {
            column.name: column.dataType for column in self._read(spark, table).schema
        }
        for column in schema:
            if existing_types.get(column.name) != column.dataType:
                name = self.quoted(spark, column.name)
                drop = (
                    [f"ALTER TABLE {table} DROP COLUMN {name}"]
                    if column.name in existing_types
                    else []
                )
                self.execute(
                    spark,
                    *drop,
                    f"ALTER TABLE {table} ADD {name} {self._type_name(spark, column.dataType)}",
                )

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append rows by column name, casting to the table's types. Missing columns are set to null."""
        with self._insertion(df, table) as insert_sql:
            self.execute(df.sparkSession, insert_sql)

    def merge(self, df: DataFrame, table: str, covering: DataFrame) -> None:
        """Delete the keys in the single-column DataFrame ``covering`` and insert ``df``, in one transaction."""
        (key,) = covering.columns
        key_column = self.quoted(df.sparkSession, key)
        with self._staged(covering.distinct(), key) as keys_table, self._insertion(
            df, table, key
        ) as insert_sql:
            delete_sql = f"DELETE FROM {table} WHERE {key_column} IN (SELECT {key_column} FROM {keys_table})"
            self.execute(df.sparkSession, delete_sql, insert_sql)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in one transaction. List each table after the tables it references."""
        with ExitStack() as stack:
            inserts = [
                stack.enter_context(self._insertion(df, table))
                for table, df in tables.items()
            ]
            deletes = [f"DELETE FROM {table}" for table in reversed(list(tables))]
            self.execute(next(iter(tables.values())).sparkSession, *deletes, *inserts)

    def scan(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table or a parenthesised subquery in parallel over several connections.

        ``split_by`` is a numeric column or expression in the database's SQL dialect, defaulting to the first numeric
        column. The read is range-partitioned on it. The first and last partitions are unbounded and the first
        includes nulls, so every row is read exactly once.
        """
        df = self._read(spark, table)
        numeric_columns = (
            column.name
            for column in df.schema
            if isinstance(column.dataType, NumericType)
        )
        partition_column = split_by or next(
            (self.quoted(spark, name) for name in numeric_columns), None
        )
        if partition_column is None:
            return df
        bounds_query = f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}) bounds"
        low, high = self._read(spark, bounds_query).first()
        return (
            df
            if low == high
            else self._read(
                spark,
                table,
                _build_partition_predicates(
                    partition_column, low, high, self.max_connections
                ),
            )
        )

    def quoted(self, spark: SparkSession, name: str) -> str:
        """Quote an identifier for this database's SQL dialect, escaping any embedded quote characters."""
        quote_char = self._dialect(spark).quoteIdentifier("")[0]
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in one transaction."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        properties.putAll(dict(self.properties))
        with closing(
            getattr(spark._jvm, "java.sql.DriverManager").getConnection(
                self.url, properties
            )
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _insertion(
        self, df: DataFrame, table: str, key: str | None = None
    ) -> Iterator[str]:
        """Stage ``df`` with the target table's schema and yield the INSERT statement that loads the staged rows."""
        df = conform_to_target(df, self._read(df.sparkSession, table).schema)
        columns = ", ".join(self.quoted(df.sparkSession, name) for name in df.columns)
        with self._staged(df, key) as staging_table:
            yield f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"

    @contextmanager
    def _staged(self, df: DataFrame, key: str | None) -> Iterator[str]:
        """Write ``df`` to a temporary staging table in parallel and yield the table's name.

        The row count is validated because a task that fails just after committing is retried and writes duplicates.
        """
        spark = df.sparkSession
        expected_count = df.count()
        options = {"numPartitions": str(self.max_connections), **self._options}
        for _ in range(_WRITE_ATTEMPTS):
            staging_table = f"starloom_{uuid.uuid4().hex[:20]}"
            self.create_table(spark, staging_table, df.schema, key)
            try:
                df.write.jdbc(
                    self.url, staging_table, mode="append", properties=options
                )
                if (
                    self._read(
                        spark,
                        f"(SELECT COUNT(*) AS written FROM {staging_table}) counted",
                    ).first()[0]
                    == expected_count
                ):
                    yield staging_table
                    return
            finally:
                self.execute(spark, f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"no attempt wrote exactly {expected_count} rows, so the database is unchanged"
        )

    def _read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    def _dialect(self, spark: SparkSession):
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _type_name(self, spark: SparkSession, data_type: DataType) -> str:
        jdbc_utils = getattr(
            spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
        )
        jvm_type = spark._jsparkSession.parseDataType(data_type.json())
        return jdbc_utils.getJdbcType(
            jvm_type, self._dialect(spark)
        ).databaseTypeDefinition()


def _build_partition_predicates(
    column: str, low: float, high: float, num_partitions: int
) -> list[str] | None:
    boundaries = sorted(
        {low + (high - low) * i // num_partitions for i in range(1, num_partitions)}
    )
    if not boundaries:
        return None
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def get_session_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.starloom.jdbc.url``. If unset, local sessions fall back to an embedded one."""
    url = spark.conf.get(f"{JDBC_CONFIG_PREFIX}.url", None)
    return (
        Database.configured(spark, url)
        if url
        else create_embedded_database(spark, "starloom")
    )


def create_embedded_database(spark: SparkSession, name: str) -> Database:
    """Create an in-memory Derby database in a local session's JVM, for experimentation. No port is opened."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"executors cannot reach an embedded database; name a shared one in {JDBC_CONFIG_PREFIX}.url"
        )
    system = getattr(spark._jvm, "java.lang.System")
    if not system.getProperty("derby.stream.error.file"):
        # Prevent Derby from writing its log to the working directory.
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    return Database(f"jdbc:derby:memory:{name};create=true")

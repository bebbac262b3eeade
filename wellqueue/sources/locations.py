"""Table storage locations: files, the Spark catalog or a relational database."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wellqueue import filesystem
from wellqueue.functions.measures import finite
from wellqueue.scratch import materialize, working_tables
from wellqueue.sources.schemas import DOUBLE, SourceError, conform_to_schema

JDBC_WRITE_ATTEMPTS = 3
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Substrings of Spark error messages that indicate a file or database read failure.
SCAN_FAILURE_MARKERS = ("FAILED_READ_FILE", "datasources.jdbc")


@dataclass(frozen=True)
class Location(ABC):
    """A table location that supports full reads and full overwrites."""

    date_format: str | None = field(default=None, kw_only=True)
    """The Spark datetime pattern, such as ``dd.MM.yyyy``, for parsing this source's non-ISO date strings."""

    parses_text: ClassVar[bool] = False
    """Whether this source may provide dates and numbers as strings that need parsing."""

    @abstractmethod
    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its source schema."""

    @abstractmethod
    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Existing data is deleted before ``rows`` is evaluated."""

    @working_tables()
    def replace(self, rows: DataFrame) -> None:
        """Like `overwrite`, but roll back to the existing data on failure.

        The new rows are materialised and the existing rows backed up before the table is modified. If the write then
        fails, the backup is restored. Only an unreadable table is replaced without a backup.
        """
        if not self.exists(rows.sparkSession):
            self.overwrite(rows)
            return
        staged_df = materialize(rows)
        backup_df = self._copy(rows.sparkSession)
        try:
            self.overwrite(staged_df)
        except Exception:
            if backup_df is not None:
                self.overwrite(backup_df)
            raise

    def _copy(self, spark: SparkSession) -> DataFrame | None:
        try:
            existing_df = self.read(spark)
        except (PySparkException, Py4JJavaError):
            return None
        try:
            return materialize(existing_df)
        except (PySparkException, Py4JJavaError):
            if scan_failure(existing_df) is None:
                raise
            return None


@dataclass(frozen=True)
class Files(Location):
    """A file or directory in a self-describing format, such as Parquet or ORC."""

    path: str
    format: str = "parquet"

    split_bytes: int | None = field(default=None, kw_only=True)
    """The maximum input split size in bytes, unless the session's limit is lower. Row groups are never split."""

    def exists(self, spark: SparkSession) -> bool:
        return filesystem.exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.load(self.path, self.format)
        if (
            self.split_bytes is None
            or self.split_bytes >= spark._jconf.filesMaxPartitionBytes()
        ):
            return df
        # Split size comes from the session that opened the files, so use a clone to avoid affecting other tables.
        cloned_session = spark._jsparkSession.cloneSession()
        cloned_session.conf().set(MAX_PARTITION_BYTES_KEY, str(self.split_bytes))
        plan = (
            cloned_session.read()
            .format(self.format)
            .schema(df._jdf.schema())
            .load(self.path)
            .logicalPlan()
        )
        return DataFrame(
            spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
                spark._jsparkSession, plan
            ),
            spark,
        )

    def overwrite(self, rows: DataFrame) -> None:
        rows.write.save(self.path, self.format, mode="overwrite")


@dataclass(frozen=True)
class CsvFiles(Location):
    """CSV files with headers.

    Quotes are escaped by doubling. An unquoted empty field is null and ``""`` is an empty string.
    Fields may span multiple lines, so files are not splittable: deliver a large table as many files.
    """

    path: str
    line_separator: str = "\n"
    parses_text: ClassVar[bool] = True

    def exists(self, spark: SparkSession) -> bool:
        return filesystem.exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        # Spark also reads "" as null unless nullValue is set to a sentinel that never appears in the data.
        null_sentinel = uuid.uuid4().hex
        return spark.read.csv(
            self.path,
            multiLine=True,
            nullValue=null_sentinel,
            enforceSchema=False,
            **self._dialect,
        )

    def overwrite(self, rows: DataFrame) -> None:
        rows.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
            self.path,
            mode="overwrite",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **self._dialect,
        )

    @property
    def _dialect(self) -> dict[str, str]:
        return {
            "header": "true",
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "lineSep": self.line_separator,
        }


@dataclass(frozen=True)
class CatalogTable(Location):
    """A table in Spark's catalog."""

    name: str

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.table(self.name)

    def overwrite(self, rows: DataFrame) -> None:
        rows.write.saveAsTable(self.name, mode="overwrite")


@dataclass(frozen=True)
class JdbcTable(Location):
    """A table in a relational database.

    ``options`` are passed to Spark's JDBC source: ``url``, credentials and, to read a large table in parallel,
    ``partitionColumn`` with its bounds. They are excluded from ``repr`` to keep them out of logs and error messages.
    """

    table: str
    options: Mapping[str, str] = field(repr=False)
    parses_text: ClassVar[bool] = True

    @classmethod
    def from_query(
        cls, query: str, options: Mapping[str, str], date_format: str | None = None
    ) -> "JdbcTable":
        """Wrap a query as a read-only table. Unlike Spark's ``query`` option, this allows partitioned reads."""
        return cls(
            f"({query.strip().removesuffix(';')}\n) source_query",
            options,
            date_format=date_format,
        )

    def exists(self, spark: SparkSession) -> bool:
        try:
            return bool(self.read(spark).columns)
        except (PySparkException, Py4JJavaError):
            return False

    def read(self, spark: SparkSession) -> DataFrame:
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        return spark.read.load(format="jdbc", dbtable=self.table, **options)

    def overwrite(self, rows: DataFrame) -> None:
        # Verify the row count: a task whose executor is lost just after committing is retried and inserts duplicates.
        expected_count = rows.count()
        for _ in range(JDBC_WRITE_ATTEMPTS):
            rows.write.save(
                format="jdbc", mode="overwrite", dbtable=self.table, **self.options
            )
            count_query = self.from_query(
                f"SELECT COUNT(*) AS stored_rows FROM {self.table}", self.options
            )
            if count_query.read(rows.sparkSession).first()[0] == expected_count:
                return
        raise RuntimeError(
            f"{self.table} does not hold the {expected_count} rows written to it"
        )


def read_validated(
    spark: SparkSession, location: Location, schema: StructType
) -> DataFrame:
    """Read a table and conform it to ``schema`` without cleaning its values. Raise `SourceError` on failure."""
    try:
        return conform_to_schema(
            location.read(spark), schema, location.parses_text, location.date_format
        )
    except (SourceError, PySparkException, Py4JJavaError) as error:
        raise SourceError(f"{location}: {_summarise_error(error)}") from error


def scan_failure(rows: DataFrame) -> str | None:
    """Fully scan ``rows`` and return a summary of the file or database read error, if any. Re-raise other errors."""
    try:
        rows.write.save(format="noop", mode="overwrite")
    except (PySparkException, Py4JJavaError) as error:
        if not any(marker in str(error) for marker in SCAN_FAILURE_MARKERS):
            raise
        return _summarise_error(error)
    return None


def _summarise_error(error: Exception) -> str:
    return (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    ).splitlines()[0]


def read_source(
    spark: SparkSession, location: Location, schema: StructType
) -> DataFrame:
    """Read a table with `read_validated` and replace NaN and infinite values with null."""
    return nullify_non_finite(read_validated(spark, location, schema))


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    measures = {
        column.name: finite(col(column.name))
        for column in rows.schema
        if column.dataType == DOUBLE
    }
    return rows.withColumns(measures) if measures else rows

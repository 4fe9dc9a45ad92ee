"""Loading the platform exports and the roster with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnledger.schemas import REQUIRED_COLUMNS, SOURCE_SCHEMAS


class SourceError(ValueError):
    """A source is missing, unreadable or lacks a required column."""


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, numeric) and isinstance(found, numeric):
        return True
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, timestamps) and isinstance(found, timestamps)


def check_columns(name: str, schema: T.StructType, required: Iterable[str] | None = None) -> list[str]:
    """Problems with a table's columns: missing required ones and incompatible types."""
    declared = SOURCE_SCHEMAS.get(name)
    found = {f.name: f.dataType for f in schema.fields}
    problems = []
    for column in REQUIRED_COLUMNS.get(name, ()) if required is None else required:
        if column not in found:
            problems.append(f"{name}.{column} is missing")
        elif declared is not None and column in declared.fieldNames():
            if not _compatible(declared[column].dataType, found[column]):
                problems.append(f"{name}.{column} has type {found[column].simpleString()}")
    return problems


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns with their declared types; absent optional columns are NULL.

    Raises SourceError when a required column is missing or has an incompatible type.
    """
    problems = check_columns(name, df.schema)
    if problems:
        raise SourceError("; ".join(problems))
    declared = SOURCE_SCHEMAS[name]
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in declared.fields
    ]
    return df.select(*cols)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source as stored (its own footer schema), raising SourceError when unreadable."""
    path = source_path(source_dir, name)
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the reader raises several exception types
        raise SourceError(f"cannot read {path}: {exc}") from exc


def read_source(spark: SparkSession, source_dir: str, name: str, validate: bool = False) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema.

    With ``validate`` the file footer is checked first, so a missing required column
    fails the load instead of reading as a column of NULLs. Without it no job runs
    until the data is used: the declared schema replaces footer inference.
    """
    if validate:
        return conform(name, read_raw(spark, source_dir, name))
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


class Sources(Mapping[str, DataFrame]):
    """The twelve input tables by name, loaded lazily from a folder or given directly."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame] | None = None,
                 source_dir: str | None = None, validate: tuple[str, ...] = ("roster",)):
        self.spark = spark
        self.source_dir = source_dir
        self.validate = validate
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(spark, source_dir=source_dir)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.source_dir is None:
                raise KeyError(name)
            self._tables[name] = read_source(self.spark, self.source_dir, name, name in self.validate)
        return self._tables[name]

    def __iter__(self):
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy in which one table is replaced."""
        tables = dict(self._tables)
        tables[name] = df
        return Sources(self.spark, tables, self.source_dir, self.validate)


def sources_from_rows(spark: SparkSession, rows: Mapping[str, list]) -> Sources:
    """Sources built from Python rows in declared column order; absent tables are empty."""
    tables = {
        name: spark.createDataFrame(rows.get(name, []), schema)
        for name, schema in SOURCE_SCHEMAS.items()
    }
    return Sources(spark, tables)

"""Connectors: the platform database over JDBC, the roster spreadsheet export, and report files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnledger.schemas import SOURCE_SCHEMAS
from learnledger.sources.tables import SourceError, check_columns, conform


def scan_database(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read one platform table over JDBC, in parallel ranges of ``partition_column`` when given.

    Base tables are read rather than the result of one big SQL statement, so that Spark
    does the joins and aggregations; filters and column selections applied later are
    pushed into the database query by the JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def scan_database_sources(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                          tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """The platform tables read over JDBC and conformed to their declared schemas."""
    names = tables or [n for n in SOURCE_SCHEMAS if n != "roster"]
    return {name: conform(name, scan_database(spark, url, name, properties)) for name in names}


def scan_sheet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a roster exported from the spreadsheet as CSV with a header row, every cell as text.

    Blank cells are empty strings in a spreadsheet, while Spark's CSV reader turns them
    into NULL, so they are restored to '' to keep a blank region a group of its own.
    """
    schema = schema or SOURCE_SCHEMAS["roster"]
    df = spark.read.csv(path, schema=schema, header=True, multiLine=True, escape='"')
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna("", subset=text)


def validate_source(df: DataFrame, name: str, required: Iterable[str] | None = None,
                    on_error: str = "raise") -> DataFrame:
    """Check a source's required columns; raise, or with ``on_error="empty"`` return an empty typed table.

    A failed source is never passed on as if it were data: callers that choose the
    empty table get one with the declared schema and no rows.
    """
    if on_error not in ("raise", "empty"):
        raise ValueError("on_error must be 'raise' or 'empty'")
    problems = check_columns(name, df.schema, required)
    if not problems:
        return conform(name, df) if name in SOURCE_SCHEMAS else df
    if on_error == "raise":
        raise SourceError("; ".join(problems))
    return df.sparkSession.createDataFrame([], SOURCE_SCHEMAS[name])


def write_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write a report table to ``path`` in ``fmt`` (parquet, csv with header, json, orc)."""
    if fmt == "csv":
        df = df.select(*[F.col(c) if isinstance(df.schema[c].dataType, T.StringType)
                         else F.col(c).cast("string") for c in df.columns])
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path

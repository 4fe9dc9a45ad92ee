"""Reading a source table as a stream and running a stream to completion.

A feed is everything named ``<table>*.parquet`` in a folder: single files, or folders of part
files. Every stream writes through a checkpoint in the shared work folder, so a stopped run
resumes from the last committed micro-batch: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from learnledger.schemas import SOURCE_SCHEMAS
from learnledger.session import work_path
from learnledger.sources import store


def feed_path(source_dir: str, table: str) -> str:
    """The pattern that all deliveries of ``table`` match."""
    return f"{source_dir.rstrip('/')}/{table}*.parquet"


def feed(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the deliveries of ``table`` in ``source_dir``."""
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_path(source_dir, table))
    )


def delivered_files(spark: SparkSession, source_dir: str, table: str) -> dict[str, str]:
    """The files of a feed, each with its size, time and, where the file system keeps one, its checksum."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(feed_path(source_dir, table))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = {}
    for found in fs.globStatus(pattern) or []:
        for f in fs.listStatus(found.getPath()) if found.isDirectory() else [found]:
            if not f.getPath().getName().startswith(("_", ".")):
                state = f.getLen(), f.getModificationTime(), fs.getFileChecksum(f.getPath())
                files[f.getPath().toString()] = " ".join(map(str, state))
    return files


def stream_dir(spark: SparkSession, kind: str, source_dir: str, table: str) -> str:
    """The folder that holds the checkpoint and the results of one kind of stream over a feed.

    It is the same for every run while deliveries are only added, so a later run resumes. When a file
    of an earlier run has changed or is gone, the stream starts anew in a folder of its own, since
    Spark does not read a known path again. A file replaced by one of equal size and time is
    noticed only where the file system keeps checksums.
    """
    base = work_path(spark, "streams", kind, hashlib.sha1(f"{source_dir.rstrip('/')} {table}".encode()).hexdigest()[:16])
    files, last = delivered_files(spark, source_dir, table), store.latest(spark, f"{base}/feeds")
    seen = {} if last is None else {r.path: r for r in spark.read.parquet(f"{last.path}/data").collect()}
    start = next((r.start for r in seen.values()), None)
    if start is not None and seen.keys() <= files.keys() and all(files[path] == r.state for path, r in seen.items()):
        if len(seen) == len(files):
            return f"{base}/{start}"
    else:
        start = f"start-{store.next_id(spark, f'{base}/feeds')}"
    rows = spark.createDataFrame([(path, state, start) for path, state in files.items()], "path string, state string, start string")
    store.publish(rows, f"{base}/feeds", store.next_id(spark, f"{base}/feeds"))
    return f"{base}/{start}"


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now through ``writer`` and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

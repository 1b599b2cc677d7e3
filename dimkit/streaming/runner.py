"""Micro-batch plumbing shared by the streaming jobs.

Sources are Parquet deliveries read with Structured Streaming's file source:
new files landing in a source location are picked up in order, and the
query's checkpoint records which files every micro-batch consumed. Sinks are
``foreachBatch`` handlers that commit into a ``TableStore``; each commit
carries its micro-batch id, so a batch that Spark replays after a failure
or restart is recognised and not applied twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimkit.sources.raw import SOURCE_SCHEMAS
from dimkit.sources.store import TableStore


def stream_path(source_dir: str, name: str) -> str:
    """A glob naming exactly one source table, file or folder.

    The file source needs a folder or a pattern; the one-character class
    matches the table's own name and nothing else.
    """
    return os.path.join(source_dir, f"{name}.parque[t]")


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def source_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, stream_path(source_dir, name), SOURCE_SCHEMAS[name], max_files_per_trigger)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress lives in ``checkpoint``: a restarted run continues after the last
    committed batch, and a batch interrupted mid-way is replayed with the same
    files and the same batch id.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def committed_epochs(store: TableStore, table: str) -> set[int]:
    return {int(c["meta"]["epoch"]) for c in store.commits(table) if "epoch" in c["meta"]}


def last_epoch(store: TableStore, table: str) -> int:
    done = committed_epochs(store, table)
    return max(done) if done else -1


def version_before_epoch(store: TableStore, table: str, epoch: int) -> int | None:
    """The newest version of ``table`` committed by an earlier micro-batch."""
    versions = [c["version"] for c in store.commits(table) if int(c["meta"].get("epoch", -1)) < epoch]
    return max(versions) if versions else None

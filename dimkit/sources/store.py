"""Stored tables with whole-table replacement and a commit log.

Parquet folders cannot be replaced atomically, and Spark rejects ``UPDATE``,
``MERGE`` and overwriting a table it is reading. A ``TableStore`` therefore
writes every new state of a table to a fresh version folder and only then
appends a one-line commit record. Readers take the newest committed version,
so a job that stops part-way leaves the previous version whole and readable,
and a re-run simply commits another identical version. Everything goes through
the DataFrame reader and writer, so the store works on any file system the
cluster can reach (HDFS, object stores, a shared mount).

Versions are numbered per table; one writer per table at a time is assumed.
Old versions are kept for time travel; pruning them is left to the operator
of the warehouse.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

_LOG_SCHEMA = StructType(
    [
        StructField("version", LongType(), True),
        StructField("path", StringType(), True),
        StructField("committed_at", StringType(), True),
        StructField("meta", StringType(), True),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """A folder that every executor can reach, for work tables and stream checkpoints.

    It is the configured ``spark.checkpoint.dir``, else a folder below the SQL
    warehouse; never a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/dimkit/{label}-{uuid.uuid4().hex[:12]}"


def store_at(spark: SparkSession, target: str | None, label: str) -> TableStore:
    """The store at ``target``, or a store over a fresh folder when none is given."""
    if target:
        return TableStore(spark, target)
    return TableStore(spark, fresh_location(spark, label), fresh=True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its lineage.

    Used between iterations of loops so plans stay small and a lost executor
    recomputes from the checkpoint instead of from the start.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


class TableStore:
    """A folder of versioned tables: ``<root>/<name>/data/v=N-<attempt>`` plus
    one commit record per version under ``<root>/<name>/_log``."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` says the folder was just created for this run (see
        ``fresh_location``), so no table in it has commits yet and the log need
        not be probed."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, list[dict]] = {}
        self._fresh = fresh

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commits(self, name: str) -> list[dict]:
        """Committed versions of ``name``, oldest first (a small metadata read).

        The log is read once per store object and then kept up to date by
        ``write``.
        """
        if name in self._known:
            return list(self._known[name])
        if self._fresh:
            self._known[name] = []
            return []
        try:
            rows = (
                self.spark.read.schema(_LOG_SCHEMA)
                .json(f"{self._table(name)}/_log")
                .select(*_LOG_SCHEMA.fieldNames())
                .orderBy("version")
                .collect()
            )
        except AnalysisException:
            rows = []
        out = []
        for r in rows:
            d = r.asDict()
            d["meta"] = json.loads(d["meta"]) if d["meta"] else {}
            out.append(d)
        self._known[name] = out
        return list(out)

    def latest(self, name: str) -> dict | None:
        log = self.commits(name)
        return log[-1] if log else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def write(
        self,
        name: str,
        df: DataFrame,
        meta: dict | None = None,
        partition_by: list[str] | None = None,
    ) -> dict:
        """Write ``df`` as the next version of ``name`` and commit it.

        The commit record is written only after every data file is in place.
        """
        last = self.latest(name)
        version = (last["version"] if last else 0) + 1
        # Each attempt writes to its own folder, so a stopped attempt's files
        # are left alone (never overwritten or deleted) and never read.
        attempt = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table(name)}/data/v={attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        record = {
            "version": version,
            "path": path,
            "committed_at": datetime.now(timezone.utc).isoformat(),
            "meta": json.dumps(meta or {}, sort_keys=True, default=str),
        }
        (
            self.spark.createDataFrame([record], _LOG_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self._table(name)}/_log/v={attempt}")
        )
        record["meta"] = meta or {}
        self._known[name] = self.commits(name) + [record]
        return record

    def append(self, name: str, df: DataFrame, meta: dict | None = None) -> dict:
        """Append ``df`` to ``name`` without touching its existing rows.

        The rows land in their own folder and become visible with their commit
        record, so a stopped append adds nothing.
        """
        return self.write(name, df, meta={**(meta or {}), "_append": True})

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The newest committed version of ``name``, or a given one.

        A version made by ``append`` reads as the last full version plus
        every append committed after it, up to that version.
        """
        log = self.commits(name)
        if not log:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        if version is not None:
            log = [e for e in log if e["version"] <= version]
            if not log or log[-1]["version"] != version:
                raise FileNotFoundError(f"table {name!r} has no version {version}")
        paths = []
        for entry in reversed(log):
            paths.append(entry["path"])
            if not entry["meta"].get("_append"):
                break
        return self.spark.read.parquet(*reversed(paths))

    def read_or(self, name: str, empty: DataFrame) -> DataFrame:
        """The newest committed version, or ``empty`` when there is none yet."""
        return self.read(name) if self.exists(name) else empty


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df

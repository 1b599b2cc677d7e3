"""Ordered steps over keys of any size.

A history step (previous row, change test, closing date, version in force) needs a
key's rows in order. Rows are exchanged once, by key. Only a key with more rows than
one task should hold is cut into slices of its order, and what a slice must know of
the slices before and after it comes from a small table of borders, aggregated
before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.sources.store import fresh_location

#: A key with more rows than this is cut into slices of about half as many.
DEFAULT_CHUNK_ROWS = 250_000

#: Tasks over which events without a key or time are spread.
LOOSE_SLICES = 1_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Spark then knows its real size, so it broadcasts the table only where it is
    small, and every later use sees the same rows.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_points(df: DataFrame, key: str, order: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame | None:
    """Where to cut the keys that have more than ``chunk_rows`` rows: ``_cut_key`` and
    the sorted array ``_cuts``; None when there is no such key.

    An instant becomes a cut by its hash, with a chance that grows with its number
    of rows. Cuts therefore follow the rows, not the calendar: a key whose rows bunch
    in one week is cut within that week. Rows of one key and instant stay together.
    """
    hot = df.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk_rows).select("_hot")
    hot = stored(hot, "hot-keys")
    if hot.isEmpty():
        return None
    instants = df.select(key, order).where(F.col(order).isNotNull()).join(hot, F.col(key).eqNullSafe(F.col("_hot")), "left_semi")
    instants = instants.groupBy(key, order).agg(F.count(F.lit(1)).alias("_n"))
    picked = instants.where(F.pmod(F.xxhash64(key, order), F.lit(chunk_rows)) < 2 * F.col("_n"))
    return stored(picked.groupBy(F.col(key).alias("_cut_key")).agg(F.sort_array(F.collect_list(order)).alias("_cuts")), "cuts")


def _place(cuts: Column, value: Column) -> Column:
    """How many of the sorted ``cuts`` are at or before ``value`` (NULL: all), by halving."""
    steps = F.array(*[F.lit(1 << i) for i in range(24, -1, -1)])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) <= value, at + step).otherwise(at))
    return F.when(value.isNull(), F.size(cuts)).otherwise(found)


def with_slices(df: DataFrame, cuts: DataFrame | None, key: str, order: str) -> DataFrame:
    """Add ``_chunk``: 0 for whole keys, 1 and up for the slices of cut keys."""
    if cuts is None:
        return df.withColumn("_chunk", F.lit(0))
    joined = df.join(cuts, F.col(key).eqNullSafe(F.col("_cut_key")), "left")
    placed = F.when(F.col("_cuts").isNotNull(), 1 + _place(F.col("_cuts"), F.col(order))).otherwise(F.lit(0))
    return joined.withColumn("_chunk", placed).drop("_cut_key", "_cuts")


def with_borders(df: DataFrame, borders: DataFrame, key: str) -> DataFrame:
    """Join the columns that ``borders`` holds for each key and ``_chunk``."""
    named = stored(borders.withColumnsRenamed({key: "_border_key", "_chunk": "_border_chunk"}), "borders")
    same = F.col(key).eqNullSafe(F.col("_border_key")) & (F.col("_chunk") == F.col("_border_chunk"))
    return df.join(named, same, "left").drop("_border_key", "_border_chunk")


def in_order(order: str) -> Column:
    """A value that sorts like ``order`` with NULL last, for ``min_by`` and ``max_by``."""
    return F.struct(F.col(order).isNull(), F.col(order))


def latest_versions(events: DataFrame, key: str, at: str, versions: DataFrame, starts: str, columns: Sequence[str],
                    same_instant: bool = True, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every event with the ``columns`` of its key's latest version at the time ``at``.

    Events and versions are sorted together and the last version is carried forward,
    so the work is one exchange and one sort, however many versions a key has; a join
    would compare each event with all of them. Both are stored first, because very large
    keys need further passes over them, which would compute the inputs anew. A version that starts at the very time
    of an event counts with ``same_instant``. Events without a key or time, or before
    the first version, get NULLs. ``versions`` holds one row per key and start;
    ``columns`` must not be names of event columns.
    """
    # Key and time are carried once, unless the versions have them in another type.
    alike = {c: name for c, name, other in ((key, "_key", key), (at, "_at", starts)) if events.schema[c].dataType == versions.schema[other].dataType}
    others = [c for c in events.columns if c not in alike] or [key]
    told = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*others).alias("_event"))
    known = versions.where(F.col(key).isNotNull() & F.col(starts).isNotNull()).select(
        F.col(key).alias("_key"), F.col(starts).alias("_at"), F.struct(*columns).alias("_version"))
    both = stored(told.unionByName(known, allowMissingColumns=True), "timeline")
    placed = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    cuts = cut_points(both.where(placed), "_key", "_at", chunk_rows)
    loose = -1 - F.pmod(F.xxhash64("_key", "_at", "_event"), F.lit(LOOSE_SLICES)).cast("int")
    both = with_slices(both, cuts, "_key", "_at").withColumn("_chunk", F.when(placed, F.col("_chunk")).otherwise(loose))
    is_event = F.col("_event").isNotNull()
    w = Window.partitionBy("_key", "_chunk").orderBy("_at", is_event.asc() if same_instant else is_event.desc())
    found = both.withColumn("_found", F.last("_version", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if cuts is not None:
        last = both.where("_chunk > 0").groupBy("_key", "_chunk").agg(
            F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_last"))
        earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        borders = last.select("_key", "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
        found = with_borders(found, borders, "_key").withColumn("_found", F.coalesce("_found", "_carried"))
    event = [F.col(alike.get(c, f"_event.{c}")).alias(c) for c in events.columns]
    return found.where(is_event).select(*event, *[F.col("_found")[c].alias(c) for c in columns])

"""Row-selection operators over keyed, ordered rows.

Window operators (first/latest row, change detection, validity intervals)
are one shuffle on the key and one sort. ``latest_by_max`` does the same job
as a partial aggregation, which shrinks a hot key before the shuffle. The
``chunked_*`` helpers cut keys with very many rows into slices and pass values
over the slices' borders, so no such key is processed by a single task. Orders are lists of
column names or ``Column`` sort expressions; names sort NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import col_
from dimkit.operators.slices import DEFAULT_CHUNK_ROWS, cut_points, in_order, with_borders, with_slices

Cols = Sequence[str | Column]


def _asc(cols: Cols) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c).asc_nulls_last() for c in cols]


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_by_max(df: DataFrame, key: str | Sequence[str], order: Sequence[str], smallest: bool = False,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Latest row per key as a plain aggregation: ``max_by`` over a struct.

    Unlike a window this is partially aggregated before the shuffle, so a key
    holding a third of all rows is reduced map-side to one row per task. The
    order columns must make the choice unique (rows tied on them must be
    copies). With ``smallest`` the earliest row is kept instead. NULL keys
    form one group. With ``columns`` only those are returned besides the keys,
    and no others are shuffled; Spark cannot prune them from a struct itself.
    """
    keys = _keys(key)
    others = [c for c in columns or df.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if smallest else F.max_by
    return (
        df.groupBy(*keys)
        .agg(pick(F.struct(*[F.col(c) for c in others]), order_struct).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*[c for c in df.columns if c in keys or c in others])
    )


def drop_unchanged(df: DataFrame, key: str | Sequence[str], order: Cols, tracked: Sequence[str]) -> DataFrame:
    """Keep rows that open a version: the first per key, or any whose tracked
    values differ from the previous row's, compared null-safely.

    A, A, B, A keeps three rows; NY, NULL, NULL, NY keeps three. The previous
    row is taken as one lagged struct, which tells "no previous row" (NULL
    struct) from "previous row with all NULL values".
    """
    w = Window.partitionBy(*_keys(key)).orderBy(*_asc(order))
    cur = F.struct(*[F.col(c) for c in tracked])
    flagged = df.withColumn("_prev", F.lag(cur).over(w))
    return flagged.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(cur)).drop("_prev")


def detect_changes(
    batch: DataFrame,
    current: DataFrame,
    key: str,
    tracked: Sequence[str],
    kind_col: str | None = None,
) -> DataFrame:
    """Batch rows that are new (no current row for the key) or differ from the
    current row in a tracked column, null-safely.

    ``current`` must hold at most one row per key. Each batch row is compared
    with the current row only. With ``kind_col`` the result says ``new`` or
    ``changed``.
    """
    cur = current.select(F.col(key).alias("_ck"), *[F.col(c).alias(f"_c_{c}") for c in tracked])
    joined = batch.join(cur, batch[key] == cur["_ck"], "left")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    out = joined.where(F.col("_ck").isNull() | ~same)
    if kind_col:
        out = out.withColumn(kind_col, F.when(F.col("_ck").isNull(), "new").otherwise("changed"))
    return out.drop("_ck", *[f"_c_{c}" for c in tracked])


def update_from(target: DataFrame, source: DataFrame, on: str, set_cols: dict[str, Column | str]) -> DataFrame:
    """Rewrite columns of target rows that have a matching source row.

    ``set_cols`` maps a target column to an expression over the source (which is
    joined under the prefix ``_src_``). The source must hold one row per key.
    """
    src = source.select(*[F.col(c).alias(f"_src_{c}") for c in source.columns])
    joined = target.join(src, target[on] == src[f"_src_{on}"], "left")
    matched = F.col(f"_src_{on}").isNotNull()
    out = joined
    for c, expr in set_cols.items():
        e = col_(expr)
        out = out.withColumn(c, F.when(matched, e).otherwise(F.col(c)))
    return out.select(*target.columns)


def upsert(target: DataFrame, batch: DataFrame, key: str | Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Insert or replace rows by key, so replaying a batch adds no duplicates.

    Without ``order`` a batch row always replaces the target row. With
    ``order`` (e.g. a load stamp) the row that is greatest in that order wins,
    whichever side it comes from, which makes the result independent of the
    order batches are applied in.
    """
    keys = _keys(key)
    if order is None:
        return target.join(batch.select(*keys).distinct(), keys, "left_anti").unionByName(batch)
    both = target.unionByName(batch)
    return latest_by_max(both, keys, order)


def high_water_mark(target: DataFrame, col: str) -> Column:
    """Scalar subquery: the target's greatest ``col`` (NULL when it is empty)."""
    return target.agg(F.max(col)).scalar()


def rows_after_high_water(source: DataFrame, target: DataFrame, col: str, lookback: Column | None = None) -> DataFrame:
    """Source rows strictly later than the target's greatest ``col``.

    A NULL mark (empty target) admits every row. ``lookback`` widens the window
    backwards by an interval; replays are then absorbed by an upsert.
    """
    mark = high_water_mark(target, col)
    threshold = mark - lookback if lookback is not None else mark
    return source.where(mark.isNull() | (F.col(col) > threshold))


def adaptive_chunks(df: DataFrame, key: str, order: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``_chunk``: 0 for ordinary keys, a slice of ``order`` for keys with more
    than ``chunk_rows`` rows (see ``cut_points``).

    The chunk never decreases with ``order`` within a key and is the same however
    often a plan evaluates it.
    """
    return with_slices(df, cut_points(df, key, order, chunk_rows), key, order)


def _sliced(df: DataFrame, key: str, order: str, chunk: Column | None, chunk_rows: int) -> tuple[DataFrame, bool]:
    """``df`` with ``_chunk``, and whether any key may have several."""
    if chunk is not None:
        return df.withColumn("_chunk", chunk), True
    cuts = cut_points(df, key, order, chunk_rows)
    return with_slices(df, cuts, key, order), cuts is not None


def chunked_previous(df: DataFrame, key: str, order: str, value: str | Column, chunk: Column | None, out: str,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Attach the previous row's ``value`` (by ``order`` within ``key``) as
    ``out`` without putting a whole key into one task.

    Rows are windowed per (key, chunk); the first row of a chunk takes the
    last value of the key's previous non-empty chunk from a small table of
    borders. Equal to ``lag`` over the key's rows when ``chunk`` is
    non-decreasing in ``order``; without ``chunk`` only keys with more than
    ``chunk_rows`` rows are cut.
    """
    parted, cut = _sliced(df, key, order, chunk, chunk_rows)
    held = F.struct((value if isinstance(value, Column) else F.col(value)).alias("v"))
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(order).asc_nulls_last())
    found = parted.withColumn("_before", F.lag(held).over(w))
    if cut:
        last = parted.groupBy(key, "_chunk").agg(F.max_by(held, in_order(order)).alias("_last"))
        borders = last.select(key, "_chunk", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_carried"))
        found = with_borders(found, borders, key).withColumn("_before", F.coalesce("_before", "_carried")).drop("_carried")
    return found.withColumn(out, F.col("_before.v")).withColumn(f"{out}_exists", F.col("_before").isNotNull()).drop("_chunk", "_before")


def chunked_running_max(df: DataFrame, key: str, order: str, value: str, chunk: Column | None, out: str,
                        chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The greatest ``value`` over the strictly earlier rows of the key (by
    ``order``, which must be unique within a key), computed per (key, chunk)
    and raised to the maximum of the key's earlier chunks."""
    parted, cut = _sliced(df, key, order, chunk, chunk_rows)
    earlier = Window.partitionBy(key, "_chunk").orderBy(F.col(order).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    found = parted.withColumn(out, F.max(value).over(earlier))
    if cut:
        highest = parted.groupBy(key, "_chunk").agg(F.max(value).alias("_highest"))
        before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        borders = highest.select(key, "_chunk", F.max("_highest").over(before).alias("_carried"))
        found = with_borders(found, borders, key).withColumn(out, F.greatest(out, "_carried")).drop("_carried")
    return found.drop("_chunk")

"""Slowly changing dimensions: types 0, 1, 2, 3, 4 and 6, merges and snapshots.

The operators are generic: the caller names the entity key, the column that
orders versions, the tracked columns whose change opens a version, and the
carried columns that ride along. Change detection is exact and null-safe:
NULL equals NULL and differs from any value.

Versions are found with ``lag`` and closed with ``lead``. With one window
per key a history is one shuffle and one sort; ``chunked_versions`` (used
with ``skew_safe``) runs the same steps per (key, chunk) and stitches chunk
borders, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimkit.functions.columns import OPEN_END, ntz, version_key
from dimkit.operators.rows import drop_unchanged, latest_by_max
from dimkit.operators.slices import DEFAULT_CHUNK_ROWS, cut_points, in_order, stored, with_borders, with_slices


def reduce_per_instant(feed: DataFrame, key: str, instant: str, arrival: str) -> DataFrame:
    """One row per (key, instant): the one that arrived last.

    Rows sharing key and arrival are copies, so the choice is unique. The
    window is partitioned by ``key`` alone and sorted by ``instant`` first, so
    the history windows that follow reuse its shuffle and its sort: a whole
    Type 2 build is one exchange and one sort.
    """
    w = Window.partitionBy(key).orderBy(F.col(instant).asc_nulls_last(), F.col(arrival).desc_nulls_last())
    flagged = feed.withColumn("_prev_instant", F.lag(F.struct(F.col(instant).alias("i"))).over(w))
    return flagged.where(
        F.col("_prev_instant").isNull() | ~F.col("_prev_instant.i").eqNullSafe(F.col(instant))
    ).drop("_prev_instant")


def scd0(feed: DataFrame, key: str, order: str, cols: Sequence[str], carried: Sequence[str] = (),
         prefix: str = "original_", first_seen: str = "first_seen_date") -> DataFrame:
    """Type 0: each entity's first row, its values renamed ``original_*``.

    Depends on the whole feed, not on arrival order: a late row with an earlier
    ``order`` value replaces the original.
    """
    first = latest_by_max(feed, key, [order], smallest=True)
    return first.select(
        key,
        *carried,
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
        F.col(order).alias(first_seen),
    )


def scd1(feed: DataFrame, key: str, order: str, cols: Sequence[str], last_updated: str = "last_updated") -> DataFrame:
    """Type 1: each entity's latest row; history is overwritten.

    A partial aggregation, so an entity with many rows shrinks map-side.
    """
    last = latest_by_max(feed, key, [order])
    return last.select(key, *cols, F.col(order).alias(last_updated))


def scd2(
    feed: DataFrame,
    key: str,
    order: str,
    tracked: Sequence[str],
    carried: Sequence[str] = (),
    version_key_col: str | None = "version_key",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
    open_end: Column | None = None,
    chunk: Column | None = None,
    skew_safe: bool = False,
) -> DataFrame:
    """Type 2 history: one row per real change of the tracked columns.

    With ``skew_safe`` (or an explicit ``chunk``) each key is versioned in
    chunks stitched at their borders (``chunked_versions``), so a hot key is
    spread over many tasks; otherwise one window per key (one shuffle and one
    sort).

    ``feed`` must hold one row per (key, order) (see ``reduce_per_instant``).
    A row opens a version when it is the key's first or a tracked value
    differs from the previous row's; ``valid_to`` is the next version's start,
    ``open_end`` (default 9999-12-31) for the open one. The version key hashes
    ``key-valid_from``.
    """
    if open_end is None:
        open_end = F.lit(OPEN_END).cast("date")
    if skew_safe or chunk is not None:
        out = chunked_versions(
            feed.select(key, *carried, *tracked, order), key, order, tracked, chunk,
            valid_from, valid_to, is_current, open_end,
        ).select(key, *carried, *tracked, valid_from, valid_to, is_current)
        if version_key_col:
            out = out.select(version_key(key, valid_from).alias(version_key_col), "*")
        return out
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    versions = drop_unchanged(feed, key, [order], tracked)
    nxt = F.lead(F.col(order)).over(w)
    out = versions.select(
        F.col(key),
        *[F.col(c) for c in carried],
        *[F.col(c) for c in tracked],
        F.col(order).alias(valid_from),
        F.coalesce(nxt, open_end).alias(valid_to),
        nxt.isNull().alias(is_current),
    )
    if version_key_col:
        out = out.select(version_key(key, valid_from).alias(version_key_col), "*")
    return out


def current_rows(history: DataFrame, is_current: str = "is_current") -> DataFrame:
    """The open version of each entity."""
    return history.where(F.col(is_current))


def as_of(history: DataFrame, at, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions in force at ``at``: ``valid_from <= at < valid_to``.

    An open end stored as NULL is unbounded too. On a boundary only the later
    version matches. The predicate reaches the Parquet scan as a pushed filter.
    """
    at_col = at if isinstance(at, Column) else (ntz(at) if isinstance(at, datetime) else F.lit(at))
    return history.where(
        (F.col(valid_from) <= at_col) & (F.col(valid_to).isNull() | (at_col < F.col(valid_to)))
    )


def scd3(feed: DataFrame, key: str, order: str, cols: Sequence[str], carried: Sequence[str] = (),
         last_updated: str = "last_updated") -> DataFrame:
    """Type 3: the latest row's values as ``current_*`` beside the previous
    row's as ``prior_*`` (the previous row, even when its values are equal;
    NULL when there is none).

    Two partial aggregations instead of a window per entity: the latest row,
    then the latest row before it (rows joined to their entity's latest
    instant, which adaptive execution splits for a hot entity).
    """
    picked = feed.select(key, order, *carried, *cols)
    latest = latest_by_max(picked, key, [order])
    before = picked.join(latest.select(F.col(key).alias("_lk"), F.col(order).alias("_lo")), F.col(key) == F.col("_lk"))
    prior = latest_by_max(
        before.where(F.col(order) < F.col("_lo")).select(key, order, *cols), key, [order]
    ).select(F.col(key).alias("_pk"), *[F.col(c).alias(f"prior_{c}") for c in cols])
    return latest.join(prior, latest[key] == prior["_pk"], "left").select(
        key,
        *carried,
        *[x for c in cols for x in (F.col(c).alias(f"current_{c}"), F.col(f"prior_{c}"))],
        F.col(order).alias(last_updated),
    )


def scd4_history(feed: DataFrame, key: str, order: str, cols: Sequence[str], version_date: str = "version_date") -> DataFrame:
    """Type 4 history half: every feed row as an append-only version log."""
    return feed.select(key, *cols, F.col(order).alias(version_date))


def scd6(
    feed: DataFrame,
    key: str,
    order: str,
    tracked: Sequence[str],
    cols: Sequence[str],
    open_end: Column | None = None,
    skew_safe: bool = False,
) -> DataFrame:
    """Type 6: Type 2 versions carrying ``historical_*`` and ``current_*`` values.

    ``cols`` must be a subset of ``tracked``, so the open version holds the
    current values. By default they are spread over the entity's rows with a
    window over the whole partition; with ``skew_safe`` the versions are built
    in chunks and the open version is joined back by key.
    """
    missing = set(cols) - set(tracked)
    if missing:
        raise ValueError(f"scd6 columns must be tracked: {sorted(missing)}")
    hist = scd2(feed, key, order, tracked, version_key_col=None, open_end=open_end, skew_safe=skew_safe)
    if not skew_safe:
        whole = Window.partitionBy(key).orderBy("valid_from").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        out = hist
        for c in cols:
            out = out.withColumn(f"current_{c}", F.last(F.col(c)).over(whole))
    else:
        now = hist.where(F.col("is_current")).select(F.col(key).alias("_ck"), *[F.col(c).alias(f"current_{c}") for c in cols])
        out = hist.join(now, hist[key] == now["_ck"], "left").drop("_ck")
    return out.select(
        key,
        *[x for c in cols for x in (F.col(c).alias(f"historical_{c}"), F.col(f"current_{c}"))],
        "valid_from",
        "valid_to",
        "is_current",
    )


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    order: str,
    tracked: Sequence[str],
    carried: Sequence[str] = (),
    version_key_col: str = "version_key",
    skew_safe: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into Type 2 history; returns ``(merged, late)``.

    ``batch`` holds feed rows, one per (key, order). Rows not later than their
    key's open ``valid_from`` are late: they change nothing and are returned
    separately. Closed versions pass through untouched. Per key, the open
    version followed by the on-time batch rows is versioned by ``scd2``'s
    rules, so a changed key's open row is closed and successors opened, new
    keys start fresh and keys absent from the batch keep their open row.
    Replaying a batch changes nothing, since all its rows are then late or
    unchanged. ``history`` is read three times, so pass a stored table rather
    than a long lazy plan.
    """
    closed = history.where(~F.col("is_current"))
    open_rows = history.where(F.col("is_current"))
    open_start = open_rows.select(F.col(key).alias("_ok"), F.col("valid_from").alias("_open_from"))
    tagged = batch.join(open_start, batch[key] == open_start["_ok"], "left")
    is_late = F.col("_open_from").isNotNull() & (F.col(order) <= F.col("_open_from"))
    late = tagged.where(is_late).drop("_ok", "_open_from")
    on_time = tagged.where(~is_late).select(key, *carried, *tracked, order)
    seeds = open_rows.select(key, *carried, *tracked, F.col("valid_from").alias(order))
    rebuilt = scd2(seeds.unionByName(on_time), key, order, tracked, carried, version_key_col=version_key_col, skew_safe=skew_safe)
    merged = closed.unionByName(rebuilt.select(*history.columns))
    return merged, late


def _snapshot_key(key: str, valid_from: str, fmt: str) -> Column:
    return version_key(key, valid_from, fmt)


def snapshot_check(
    previous: DataFrame | None,
    source: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: datetime,
    scd_id_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """One run of a snapshot with the ``check`` strategy.

    ``source`` holds one row per key (the state to capture). A key seen for the
    first time opens a row at ``run_ts``. When a checked column differs
    null-safely from the open row's, the open row is closed at ``run_ts`` and a
    row with the source's values opens. Otherwise nothing changes, even when
    unchecked columns moved. Keys absent from the source stay open. Open rows
    have a NULL ``valid_to``. One full outer join of open rows and source.
    """
    t = ntz(run_ts)
    data_cols = [c for c in source.columns if c != key]
    if previous is None:
        return _open_rows(source, key, data_cols, t, scd_id_format)
    out_cols = previous.columns
    closed = previous.where(F.col("valid_to").isNotNull())
    open_rows = previous.where(F.col("valid_to").isNull())
    src = source.select(F.col(key).alias("_sk"), *[F.col(c).alias(f"_s_{c}") for c in data_cols])
    j = open_rows.join(src, open_rows[key] == src["_sk"], "full_outer")
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    has_open = F.col(key).isNotNull()
    has_src = F.col("_sk").isNotNull()
    changed = has_open & has_src & ~same
    # Rows kept or closed: every open row, closed at run_ts when it changed.
    kept = j.where(has_open).select(
        *[F.col(c) for c in out_cols if c != "valid_to"],
        F.when(changed, t).otherwise(F.col("valid_to")).alias("valid_to"),
    ).select(*out_cols)
    # Rows opened: first appearances and successors of changed rows.
    opened_src = j.where(~has_open | changed).select(
        F.col("_sk").alias(key), *[F.col(f"_s_{c}").alias(c) for c in data_cols]
    )
    opened = _open_rows(opened_src, key, data_cols, t, scd_id_format).select(*out_cols)
    return closed.unionByName(kept).unionByName(opened)


def _open_rows(src: DataFrame, key: str, data_cols: Sequence[str], valid_from: Column, fmt: str) -> DataFrame:
    opened = src.select(key, *data_cols, valid_from.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return opened.select(_snapshot_key(key, "valid_from", fmt).alias("scd_id"), "*")


def snapshot_timestamp(
    previous: DataFrame | None,
    source: DataFrame,
    key: str,
    updated_at: str,
    scd_id_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
) -> DataFrame:
    """One run of a snapshot with the ``timestamp`` strategy.

    A key seen for the first time opens a row at its ``updated_at``. When the
    source's ``updated_at`` is later than the open row's, the open row closes
    at that instant and a row opens there, even if no value changed.
    """
    data_cols = [c for c in source.columns if c != key]
    if previous is None:
        return _open_rows(source, key, data_cols, F.col(updated_at), scd_id_format)
    out_cols = previous.columns
    closed = previous.where(F.col("valid_to").isNotNull())
    open_rows = previous.where(F.col("valid_to").isNull())
    src = source.select(F.col(key).alias("_sk"), *[F.col(c).alias(f"_s_{c}") for c in data_cols])
    j = open_rows.join(src, open_rows[key] == src["_sk"], "full_outer")
    has_open = F.col(key).isNotNull()
    has_src = F.col("_sk").isNotNull()
    newer = has_open & has_src & (F.col(f"_s_{updated_at}") > F.col(updated_at))
    kept = j.where(has_open).select(
        *[F.col(c) for c in out_cols if c != "valid_to"],
        F.when(newer, F.col(f"_s_{updated_at}")).otherwise(F.col("valid_to")).alias("valid_to"),
    ).select(*out_cols)
    opened_src = j.where(~has_open | newer).select(
        F.col("_sk").alias(key), *[F.col(f"_s_{c}").alias(c) for c in data_cols]
    )
    opened = _open_rows(opened_src, key, data_cols, F.col(updated_at), scd_id_format).select(*out_cols)
    return closed.unionByName(kept).unionByName(opened)


def snapshot_after(snapshot: DataFrame, run_ts: datetime, strategy: str = "check") -> DataFrame:
    """A snapshot table as it stood after the run at ``run_ts``.

    A snapshot never loses a row, and the interval of each row tells which runs
    opened and closed it, so the table after any later run holds the states
    after all earlier ones. With the ``check`` strategy rows begin at the run
    that opened them; with ``timestamp`` at an instant before it.
    """
    t = ntz(run_ts)
    opened, closed = (F.col(c) <= t if strategy == "check" else F.col(c) < t for c in ("valid_from", "valid_to"))
    return snapshot.where(opened).withColumn("valid_to", F.when(closed, F.col("valid_to")))


def _consecutive_month_starts(runs: Sequence[datetime | date]) -> bool:
    if not runs or not all(isinstance(r, datetime) for r in runs):
        return False
    for a, b in zip(runs, runs[1:]):
        step = (b.year * 12 + b.month) - (a.year * 12 + a.month)
        if step != 1:
            return False
    return all(r == datetime(r.year, r.month, 1) for r in runs)


def run_bucket(ts: Column, runs: Sequence[datetime | date]) -> Column:
    """The first run instant strictly after ``ts`` (NULL when none).

    ``runs`` must be ascending. Consecutive month starts are resolved by
    date arithmetic; any other series by a balanced tree of ``CASE WHEN``
    comparisons (a binary search of depth log2 of the number of runs). Neither
    needs a join or Python.
    """
    if _consecutive_month_starts(runs):
        # Monthly runs: the next month start after ts, clamped to the series.
        nxt = F.add_months(F.date_trunc("MONTH", ts), 1).cast("timestamp_ntz")
        first, last = ntz(runs[0]), ntz(runs[-1])
        return F.when(ts.isNull() | (nxt > last), F.lit(None).cast("timestamp_ntz")).otherwise(F.greatest(nxt, first))
    lits = [ntz(r) for r in runs]

    def first_after(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(None).cast("timestamp_ntz")
        mid = (lo + hi) // 2
        return F.when(lits[mid] > ts, F.coalesce(first_after(lo, mid), lits[mid])).otherwise(first_after(mid + 1, hi))

    return first_after(0, len(lits))


def replay_check_snapshots(
    events: DataFrame,
    key: str,
    event_time: str,
    tiebreak: str,
    check_cols: Sequence[str],
    keep_cols: Sequence[str],
    runs: Sequence[datetime],
    scd_id_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """The table that ``snapshot_check`` leaves after every run in ``runs``, in
    one pass instead of one job per run.

    At run ``t`` the source of a key is its latest event (by ``event_time``,
    then ``tiebreak``) with ``event_time < t``. That source can only change at
    a run whose preceding interval holds a new event, so each key reduces to
    its latest event per run interval; a version opens where the checked
    values differ from the previous interval's, exactly as the runs would
    have opened it, and closes at the next version's run.
    """
    bucketed = events.withColumn("_run", run_bucket(F.col(event_time), runs)).where(F.col("_run").isNotNull())
    per_run = latest_by_max(bucketed.select(key, "_run", event_time, tiebreak, *[c for c in keep_cols if c not in (event_time, tiebreak)]),
                            [key, "_run"], [event_time, tiebreak])
    changes = drop_unchanged(per_run, key, ["_run"], check_cols)
    w = Window.partitionBy(key).orderBy("_run")
    out = changes.select(
        key,
        *keep_cols,
        F.col("_run").alias("valid_from"),
        F.lead("_run").over(w).alias("valid_to"),
    )
    return out.select(_snapshot_key(key, "valid_from", scd_id_format).alias("scd_id"), "*")


def replay_timestamp_snapshots(
    events: DataFrame,
    key: str,
    event_time: str,
    tiebreak: str,
    keep_cols: Sequence[str],
    runs: Sequence[datetime],
    scd_id_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
) -> DataFrame:
    """The table that ``snapshot_timestamp`` leaves after every run in ``runs``.

    Every run that sees a newer event opens a version at that event's time, so
    the versions are the latest event of each run interval.
    """
    bucketed = events.withColumn("_run", run_bucket(F.col(event_time), runs)).where(F.col("_run").isNotNull())
    per_run = latest_by_max(bucketed.select(key, "_run", event_time, tiebreak, *[c for c in keep_cols if c not in (event_time, tiebreak)]),
                            [key, "_run"], [event_time, tiebreak])
    w = Window.partitionBy(key).orderBy("_run")
    out = per_run.select(
        key,
        *keep_cols,
        F.col(event_time).alias("valid_from"),
        F.lead(event_time).over(w).alias("valid_to"),
    )
    return out.select(_snapshot_key(key, "valid_from", scd_id_format).alias("scd_id"), "*")


def chunked_versions(
    rows: DataFrame,
    key: str,
    order: str,
    tracked: Sequence[str],
    chunk: Column | None = None,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
    open_end: Column | None = None,
    arrival: str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Versions of ``rows`` without putting a whole key into one task.

    ``rows`` holds one row per key and ``order``; with ``arrival`` it may hold
    several, and the one that arrived last is kept, in the same window
    partitioning, so the reduction costs no extra shuffle.

    Whole rows are exchanged once and sorted once. Keys with more than
    ``chunk_rows`` rows are cut into slices (``cut_points``), or all keys by
    ``chunk``, any column that never decreases with ``order`` within a key. Two
    values then cross the slices' borders, both aggregated before the exchange:
    the tracked values that the slice before ended with, for the change test of a
    slice's first row, and the start of the next version in a later slice, for
    closing a slice's last version. That start is the earliest row that differs
    from what its slice began with. The result equals one window per key: a row
    opens a version when it is the key's first or a tracked value differs
    null-safely from the previous row's.
    """
    held = F.struct(F.struct(*[F.col(c) for c in tracked]).alias("v"))
    cuts = None if chunk is not None else cut_points(rows, key, order, chunk_rows)
    if cuts is not None:
        rows = stored(rows, "versioned")  # the borders take further passes
    parted = rows.withColumn("_chunk", chunk) if chunk is not None else with_slices(rows, cuts, key, order)
    by = Window.partitionBy(key, "_chunk") if chunk is not None or cuts is not None else Window.partitionBy(key)
    in_time = by.orderBy(F.col(order).asc_nulls_last())
    kept = parted
    if arrival is not None:
        by_arrival = by.orderBy(F.col(order).asc_nulls_last(), F.col(arrival).desc_nulls_last())
        kept = (
            parted.withColumn("_instant", F.lag(F.struct(F.col(order).alias("i"))).over(by_arrival))
            .where(F.col("_instant").isNull() | ~F.col("_instant.i").eqNullSafe(F.col(order)))
            .drop("_instant")
        )
    flagged = kept.withColumn("_before", F.lag(held).over(in_time))
    following = F.lead(order).over(in_time)
    if chunk is not None or cuts is not None:
        sliced = parted if cuts is None else parted.where("_chunk > 0")
        flagged = with_borders(flagged, _version_borders(sliced, key, order, held, arrival), key)
        flagged = flagged.withColumn("_before", F.coalesce("_before", "_carried"))
        following = F.coalesce(following, F.col("_following"))
    versions = flagged.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(held)).withColumn("_next", following)
    return versions.select(
        *[F.col(c) for c in rows.columns if c not in (order, arrival)],
        F.col(order).alias(valid_from),
        (F.coalesce("_next", open_end) if open_end is not None else F.col("_next")).alias(valid_to),
        F.col("_next").isNull().alias(is_current),
    )


def _version_borders(sliced: DataFrame, key: str, order: str, held: Column, arrival: str | None) -> DataFrame:
    """Per key and slice: the values that the slice before ended with (``_carried``)
    and the first version start after the slice (``_following``)."""
    values = sliced.select(key, "_chunk", order, held.alias("_held"), *([arrival] if arrival else []))
    if arrival is not None:
        values = values.groupBy(key, "_chunk", order).agg(F.max_by("_held", F.struct(arrival)).alias("_held"))
    by_slice = Window.partitionBy(key).orderBy("_chunk")
    last = values.groupBy(key, "_chunk").agg(F.max_by("_held", in_order(order)).alias("_last"))
    carried = stored(last.select(F.col(key).alias("_k"), F.col("_chunk").alias("_c"), F.lag("_last").over(by_slice).alias("_carried")), "carried")
    begun = values.join(carried, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_chunk") == F.col("_c")))
    changed = F.col("_carried").isNull() | ~F.col("_carried").eqNullSafe(F.col("_held"))
    # Struct values cannot be grouped cheaply; any row of a slice carries the same one.
    starts = begun.groupBy(key, "_chunk").agg(F.first("_carried").alias("_carried"), F.min(F.when(changed, F.col(order))).alias("_start"))
    later = by_slice.rowsBetween(1, Window.unboundedFollowing)
    return starts.select(key, "_chunk", "_carried", F.min("_start").over(later).alias("_following"))

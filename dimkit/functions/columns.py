"""Column expressions shared by the warehouse: signing, hashing, calendar parts.

Everything here returns a native Spark ``Column`` so it stays inside
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types whose amount leaves the investor (negative cash flow).
OUTFLOW_TYPES = ("capital_call", "fee")
# Transaction types whose amount reaches the investor (positive cash flow).
INFLOW_TYPES = ("distribution", "redemption")
# Every accepted transaction type, in the order the warehouse documents them.
TXN_TYPES = ("subscription", "capital_call", "distribution", "redemption", "fee")
# Accepted fund asset classes.
ASSET_CLASSES = (
    "Real Estate",
    "Private Credit",
    "Private Equity",
    "Art",
    "Legal Finance",
    "Short-Term Notes",
)
# Accepted accreditation statuses.
STATUSES = ("Pending", "Accredited", "Non-Accredited", "Suspended")

# Text written in place of NULL inside a surrogate key.
NULL_MARKER = "_null_"
# Separator between the fields of a surrogate key.
KEY_SEPARATOR = "-"
# End date of an open version in a Type 2 history.
OPEN_END = "9999-12-31"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal that means the same wall-clock instant in
    every session time zone (a Python ``datetime`` literal would be shifted
    by the process and session zones)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def signed_cash_flow(type_col: str | Column = "txn_type", amount_col: str | Column = "amount") -> Column:
    """Investor-perspective sign of a cash movement.

    Outflows are negated, inflows kept, anything else (subscriptions, unknown or
    NULL types) is 0. Types compare exactly, so ``' fee'`` is not a fee. A NULL
    amount on a signed type stays NULL.
    """
    t, a = col_(type_col), col_(amount_col)
    return (
        F.when(t.isin(*OUTFLOW_TYPES), -a)
        .when(t.isin(*INFLOW_TYPES), a)
        .otherwise(F.lit(0).cast("bigint"))
    )


def surrogate_key(fields: Sequence[str | Column]) -> Column:
    """MD5 hex digest of the fields as text, joined by ``-``, NULL written as ``_null_``.

    Field order matters and the format is fixed, so keys are stable across
    engines: ``(1, 2)`` hashes ``'1-2'`` and ``(1, NULL)`` hashes ``'1-_null_'``.
    """
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    parts = [F.coalesce(col_(f).cast("string"), F.lit(NULL_MARKER)) for f in fields]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def wall_clock_text(c: str | Column, fmt: str) -> Column:
    """A date or local timestamp written as text, without any time zone.

    ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd HH:mm:ss.SSSSSS``
    are built from string casts, which never shift a wall-clock time; other
    patterns go through ``date_format``.
    """
    c = col_(c)
    if fmt == "yyyy-MM-dd":
        return F.to_date(c).cast("string")
    whole = F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)
    if fmt == "yyyy-MM-dd HH:mm:ss":
        return whole
    if fmt == "yyyy-MM-dd HH:mm:ss.SSSSSS":
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz"))
        fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
        return F.concat(whole, F.lit("."), fraction)
    return F.date_format(c, fmt)


def version_key(key: str | Column, valid_from: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """MD5 of ``key-valid_from``; NULL when either part is NULL.

    ``fmt`` writes a date or timestamp ``valid_from`` (see ``wall_clock_text``).
    """
    return F.md5(F.concat(col_(key).cast("string"), F.lit(KEY_SEPARATOR), wall_clock_text(valid_from, fmt)))


def natural_key_hash(key: str | Column) -> Column:
    """MD5 of a single natural key written in decimal digits."""
    return F.md5(col_(key).cast("string"))


def date_key(d: str | Column) -> Column:
    """Integer ``yyyymmdd`` key of a date (2024-01-07 gives 20240107)."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: str | Column) -> Column:
    """Day of week with Sunday 0 and Saturday 6."""
    return (F.dayofweek(col_(d)) - 1).cast("int")


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(col_(d)), "month")


def clean_code(c: str | Column) -> Column:
    """Trim spaces at both ends, then upper-case; NULL stays NULL."""
    return F.upper(F.trim(col_(c)))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first last``; NULL when either part is NULL (no trimming)."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def whole_amount(c: str | Column) -> Column:
    """Round to a whole number, halves to the even neighbour, as BIGINT.

    Under ANSI mode a value outside the BIGINT range raises instead of wrapping.
    """
    return F.bround(col_(c), 0).cast("bigint")


def sum_where(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows matching ``cond``, other rows adding 0.

    NULL values are skipped; the sum is NULL only when every value added is NULL.
    """
    return F.sum(F.when(cond, col_(value)).otherwise(F.lit(0).cast("bigint")))


def sum_only_where(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows matching ``cond``; NULL when no row matches."""
    return F.sum(F.when(cond, col_(value)))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL and unequal to any value."""
    return ~a.eqNullSafe(b)

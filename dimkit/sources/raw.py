"""Raw sources of the investor warehouse: declared schemas and validated reads.

Each source is one Parquet table (a file or a folder of part files) named after
the source inside a source folder. Reads always apply the declared schema, so
nothing is inferred; a file whose columns or types differ from the declaration
fails the read instead of loading in part (Spark would otherwise fill a
missing column with NULLs).
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Declared schemas of the six raw sources; every column is nullable.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "investors": _schema(
        ("investor_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("state", StringType()),
        ("signup_date", DateType()),
        ("referral_source", StringType()),
        ("referred_by_investor_id", LongType()),
    ),
    "funds": _schema(
        ("fund_id", LongType()),
        ("fund_name", StringType()),
        ("asset_class", StringType()),
        ("structure", StringType()),
        ("manager", StringType()),
        ("vintage_year", IntegerType()),
        ("inception_date", DateType()),
    ),
    "nav_monthly": _schema(
        ("fund_id", LongType()),
        ("as_of_month", DateType()),
        ("nav_per_unit", DoubleType()),
    ),
    "transactions": _schema(
        ("transaction_id", LongType()),
        ("investor_id", LongType()),
        ("fund_id", LongType()),
        ("txn_date", DateType()),
        ("txn_type", StringType()),
        ("amount", DoubleType()),
        ("_loaded_at", TimestampNTZType()),
    ),
    "investor_status_updates": _schema(
        ("update_id", LongType()),
        ("investor_id", LongType()),
        ("status", StringType()),
        ("updated_at", TimestampNTZType()),
        ("source", StringType()),
    ),
    "investor_feed": _schema(
        ("investor_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("state", StringType()),
        ("accreditation", StringType()),
        ("changed_at", DateType()),
        ("received_at", TimestampNTZType()),
    ),
}

SOURCES = tuple(SOURCE_SCHEMAS)

class SchemaMismatch(ValueError):
    """A source file does not carry its declared columns and types."""


def source_path(source_dir: str, name: str) -> str:
    """Location of a source table: ``<dir>/<name>.parquet``."""
    return os.path.join(source_dir, f"{name}.parquet")


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless names, order and types match exactly."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: expected {declared.simpleString()}, found {found.simpleString()}"
        )


def read_table(spark: SparkSession, path: str, schema: StructType, what: str | None = None,
               every_part: bool = False) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the file's own schema.

    The check reads Parquet footers only; the data read then uses the declared
    schema, so column pruning and filter pushdown still reach the scan. By default
    one part file stands for all. With ``every_part`` tasks read the footers of all
    part files, and a single one with another type or a further column fails the
    read. A part that merely lacks a column reads as NULL there.
    """
    try:
        found = spark.read.option("mergeSchema", every_part).parquet(path).schema
    except (PySparkException, Py4JError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{what or path}: the part files differ in a column's type") from error
    check_schema(found, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, source_dir: str, name: str, every_part: bool = False) -> DataFrame:
    """Read one raw source of the warehouse with its declared schema."""
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source {name!r}; known: {', '.join(SOURCES)}")
    return read_table(spark, source_path(source_dir, name), SOURCE_SCHEMAS[name], name, every_part)


class RawSources:
    """The six raw sources of one source folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def investors(self) -> DataFrame:
        return self["investors"]

    @property
    def funds(self) -> DataFrame:
        return self["funds"]

    @property
    def nav_monthly(self) -> DataFrame:
        return self["nav_monthly"]

    @property
    def transactions(self) -> DataFrame:
        return self["transactions"]

    @property
    def status_updates(self) -> DataFrame:
        return self["investor_status_updates"]

    @property
    def investor_feed(self) -> DataFrame:
        return self["investor_feed"]


# Quoted fields may hold quotes (doubled), commas and line breaks; spaces count.
_CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV that ``load_csv`` reads back as it was, except
    that empty strings become NULL."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)


def load_csv(spark: SparkSession, path: str, column_types: dict[str, str] | None = None,
             schema: StructType | None = None) -> DataFrame:
    """Load headed CSV files; an empty field is NULL.

    With ``schema`` every column is declared and nothing is inferred. Without
    it the types are inferred from the data, then the columns named in
    ``column_types`` (name to Spark SQL type) are read with the given type
    instead. Malformed rows fail the read.
    """
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
    if schema is None:
        inferred = reader.option("inferSchema", True).csv(path).schema
        overrides = column_types or {}
        unknown = set(overrides) - set(inferred.fieldNames())
        if unknown:
            raise SchemaMismatch(f"{path}: no columns {sorted(unknown)} to override")
        fields = []
        for f in inferred.fields:
            dtype = _parse_type(spark, overrides[f.name]) if f.name in overrides else f.dataType
            fields.append(StructField(f.name, dtype, True))
        schema = StructType(fields)
    return reader.schema(schema).csv(path)


def _parse_type(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], f"x {ddl}").schema["x"].dataType


def values(spark: SparkSession, schema: StructType | str, rows: list[tuple]) -> DataFrame:
    """A typed table from literal rows."""
    return spark.createDataFrame(rows, schema)

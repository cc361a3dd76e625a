"""Declared sources and access to a folder of raw Parquet tables.

A source is a stored table plus what the project declares about it: the
columns it must have and, for freshness, the expression that gives its load
time and how old that may get.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Column
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from martforge.sources.catalog import quote


@dataclass(frozen=True)
class SourceSpec:
    """One declared source.

    ``columns`` is None when the declaration lists no columns; the stored
    columns are then taken as they are.  ``loaded_at`` names the load-time
    column and ``warn_after`` the freshness limit.  With
    ``read_loaded_at_as_timestamp`` a date or text load time is read as a
    timestamp (an unparseable value fails the job) instead of being refused.
    """

    name: str
    table: str
    columns: tuple[str, ...] | None
    loaded_at: str | None = None
    warn_after: timedelta | None = None
    read_loaded_at_as_timestamp: bool = False


# The project's declared sources: raw shop tables, the synced revenue feed and
# the load-stamped order batches.
SOURCES: dict[str, SourceSpec] = {
    "customers": SourceSpec("customers", "shop_customers", ("id", "first_name", "last_name")),
    "orders": SourceSpec(
        "orders",
        "shop_orders",
        ("id", "user_id", "order_date", "state", "_etl_loaded_at"),
        loaded_at="_etl_loaded_at",
        warn_after=timedelta(days=10000),
    ),
    "payment": SourceSpec(
        "payment",
        "payments",
        ("id", "order_id", "payment_method", "state", "amount", "created", "_batched_at"),
        loaded_at="_batched_at",
        warn_after=timedelta(days=10000),
    ),
    "revenue": SourceSpec(
        "revenue", "revenue", None, loaded_at="load_timestamp", warn_after=timedelta(hours=6)
    ),
    "trigger_new_orders": SourceSpec(
        "trigger_new_orders",
        "trigger_new_orders",
        None,
        loaded_at="order_date",
        warn_after=timedelta(hours=6),
        read_loaded_at_as_timestamp=True,
    ),
}


class RawTables:
    """A folder holding one Parquet table (file or directory) per name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def source(self, name: str) -> DataFrame:
        """Read a declared source through its declaration (see read_source)."""
        spec = SOURCES[name]
        return read_source(self.table(spec.table), spec)

    def source_query(self, name: str) -> str:
        """SQL that reads a declared source like ``source``, which checks its columns
        first.  It names the files' folder, not the files, so a view over it shows
        those added later."""
        spec = SOURCES[name]
        stored = {f.name.lower(): f for f in self.table(spec.table).schema.fields}
        columns = []
        for declared in self.source(name).schema.fields:
            field = stored[declared.name.lower()]
            column = quote(field.name)
            if field.dataType != declared.dataType:
                column = f"cast({column} as {declared.dataType.simpleString()})"
            columns.append(f"{column} as {quote(declared.name)}")
        return f"select {', '.join(columns)} from parquet.{quote(self.path(spec.table))}"


class MissingColumnError(ValueError):
    """A declared column or load-time field is absent from the stored table."""


def read_source(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Check a stored table against its declaration and project it.

    Declared columns are matched case-insensitively and returned under their
    declared names, in declared order, with values unchanged; other stored
    columns are dropped.  A source declared without columns keeps every
    stored column but must hold its load-time field as a timestamp.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    if spec.columns is None:
        if spec.loaded_at:
            field = stored.get(spec.loaded_at.lower())
            if field is None:
                raise MissingColumnError(
                    f"source {spec.name!r} has no load-time column {spec.loaded_at!r}"
                )
            if spec.read_loaded_at_as_timestamp and isinstance(field.dataType, (DateType, StringType)):
                return df.withColumn(field.name, _as_timestamp(F.col(field.name), spec))
            if not isinstance(field.dataType, (TimestampNTZType, TimestampType)):
                raise MissingColumnError(
                    f"source {spec.name!r}: load-time column {spec.loaded_at!r} is "
                    f"{field.dataType.simpleString()}, not a timestamp"
                )
        return df
    missing = [c for c in spec.columns if c.lower() not in stored]
    if missing:
        raise MissingColumnError(
            f"source {spec.name!r} lacks declared column(s): {', '.join(missing)}"
        )
    return df.select(*[F.col(stored[c.lower()].name).alias(c) for c in spec.columns])


def _as_timestamp(value: Column, spec: SourceSpec) -> Column:
    parsed = F.try_to_timestamp(value.cast("string")).cast(TimestampNTZType())
    return F.when(
        value.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"source {spec.name!r}: load time is not a timestamp: "), value.cast("string"))),
    ).otherwise(parsed)

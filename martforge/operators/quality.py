"""Data-quality checks, the output contract and source freshness.

A check returns its violations as a DataFrame; it fails when that holds any
row.  ``run_checks`` evaluates many checks and returns one verdict row per
check: a table's not-null checks share one aggregate, and every other check
groups the one column it looks at.  Violations never leave the executors; only
counts come back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    TimestampNTZType,
)

# Accepted values declared for the reporting table.
ACCEPTED_ORDER_STATES = ("placed", "shipped", "completed", "returned", "return_pending")
ACCEPTED_PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")


def any_null(columns) -> Column:
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def not_null(df: DataFrame, columns) -> DataFrame:
    """Rows with a NULL in any of ``columns``: one output row per row and NULL
    column, ``column_name`` first, then the row's own columns."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    nulls = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return df.where(any_null(columns)).select(
        F.explode(nulls).alias("column_name"), *[F.col(c) for c in df.columns]
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row: ``unique_field, n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match) with their row counts:
    ``value_field, n_records``.  NULL passes."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def non_negative_total(df: DataFrame, key: str = "order_id", amount: str = "amount") -> DataFrame:
    """Keys whose summed amount is below zero: ``<key>, total_amount``.

    Zero passes, a NULL total passes, and a negative row passes when its
    key's sum is not negative.  A NULL key forms no group.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(amount).alias("total_amount"))
        .where(F.col("total_amount") < 0)
    )


@dataclass(frozen=True)
class Check:
    """One declared check.  ``kind`` is not_null, unique, accepted_values or
    positive_amount; ``values`` lists the accepted values."""

    table: str
    column: str
    kind: str
    values: tuple[str, ...] = field(default=())
    store_failures: bool = False


def _stg_checks() -> list[Check]:
    out = [
        Check("customers", "id", "unique"),
        Check("customers", "id", "not_null"),
        Check("orders", "id", "unique"),
        Check("orders", "id", "not_null"),
        Check("stg_customers", "customer_id", "unique"),
        Check("stg_customers", "surr_col", "unique"),
    ]
    out += [Check("stg_customers", c, "not_null") for c in ("customer_id", "first_name", "last_name", "surr_col")]
    out.append(Check("stg_orders", "order_id", "unique"))
    out += [Check("stg_orders", c, "not_null") for c in ("order_id", "customer_id", "order_date", "state")]
    out.append(Check("stg_payments", "payment_id", "unique"))
    out += [
        Check("stg_payments", c, "not_null")
        for c in ("payment_id", "order_id", "payment_method", "state", "created_at", "amount", "discount_percent")
    ]
    out.append(Check("dim_customers", "customer_id", "unique"))
    out += [
        Check("dim_customers", c, "not_null")
        for c in ("customer_id", "first_name", "last_name", "number_of_orders")
    ]
    out += [
        Check("order_analytics", "state", "accepted_values", ACCEPTED_ORDER_STATES, store_failures=True),
        Check("order_analytics", "payment_method", "accepted_values", ACCEPTED_PAYMENT_METHODS),
        Check("order_analytics", "amount", "positive_amount"),
    ]
    return out


# The project's 31 declared checks over sources and models.
DECLARED_CHECKS: tuple[Check, ...] = tuple(_stg_checks())

def _verdicts(counts: DataFrame, table: str, checks: list[Check]) -> DataFrame:
    """Rows ``table_name, column_name, check_name, failures`` from the first row of
    ``counts``, which has one column for each check."""
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(ch.column).alias("column_name"),
            F.lit(ch.kind).alias("check_name"),
            F.coalesce(F.col(f"n{i}"), F.lit(0)).cast(LongType()).alias("failures"),
        )
        for i, ch in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*rows)))


def _failures(df: DataFrame, table: str, checks: list[Check]) -> list[DataFrame]:
    """Failure counts of a table's checks: one aggregate for all its not-null checks,
    and for each other check one over the checked column alone, grouped in its own
    type.  Columns that two models share are grouped once, as Spark reuses the shuffle."""
    found = []
    nulls = [ch for ch in checks if ch.kind == "not_null"]
    if nulls:
        counted = df.agg(*[F.count_if(F.col(ch.column).isNull()).alias(f"n{i}") for i, ch in enumerate(nulls)])
        found.append(_verdicts(counted, table, nulls))
    for ch in checks:
        if ch.kind == "not_null":
            continue
        rows = {
            "unique": lambda ch: unique(df, ch.column),
            "accepted_values": lambda ch: accepted_values(df, ch.column, ch.values),
            "positive_amount": lambda ch: non_negative_total(df, amount=ch.column),
        }[ch.kind](ch)
        found.append(_verdicts(rows.agg(F.count(F.lit(1)).alias("n0")), table, [ch]))
    return found


def run_checks(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    checks=DECLARED_CHECKS,
    failure_counts: dict[tuple[str, str, str], DataFrame] | None = None,
) -> DataFrame:
    """One verdict row per check: ``table_name, column_name, check_name,
    failures, status``.

    ``failures`` counts the rows the check returns (values, not records, for
    unique and accepted-values checks).  ``failure_counts`` may supply a
    one-row, one-column DataFrame of the count for a check whose violations
    were already stored.
    """
    failure_counts = failure_counts or {}
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for ch in checks:
        by_table.setdefault(ch.table, []).append(ch)
    for table, chs in by_table.items():
        rest = []
        for ch in chs:
            count = failure_counts.get((ch.table, ch.column, ch.kind))
            if count is None:
                rest.append(ch)
            else:
                parts.append(_verdicts(count.toDF("n0"), table, [ch]))
        parts += _failures(tables[table], table, rest)
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    spec = spark.createDataFrame(
        [(c.table, c.column, c.kind, i) for i, c in enumerate(checks)],
        "table_name string, column_name string, check_name string, ord int",
    )
    keys = ["table_name", "column_name", "check_name"]
    failures = F.coalesce(F.col("failures"), F.lit(0).cast(LongType()))
    return (
        spec.join(F.broadcast(found), keys, "left")
        .select(
            *keys,
            failures.alias("failures"),
            F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        )
    )


# --- output contract -------------------------------------------------------

def _type_name(dtype: DataType) -> str:
    """The SQL name of a type; a decimal of any precision is ``decimal``."""
    return "decimal" if isinstance(dtype, DecimalType) else dtype.simpleString()


@dataclass(frozen=True)
class Contract:
    """Ordered column names with types, plus not-null columns."""

    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...] = ()


# The enforced contract of the reporting table.
ORDER_ANALYTICS_CONTRACT = Contract(
    columns=(
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("order_date", "date"),
        ("state", "string"),
        ("payment_id", "bigint"),
        ("payment_method", "string"),
        ("amount", "decimal"),
        ("created_at", "date"),
        ("first_order_date", "date"),
        ("most_recent_order_date", "date"),
    ),
    not_null=("order_id", "customer_id"),
)

VIOLATION_SCHEMA = "column_name string, problem string, n_rows bigint"


def schema_violations(df: DataFrame, contract: Contract) -> list[tuple[str, str, None]]:
    """Missing columns and type mismatches, from the schema alone."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, declared in contract.columns:
        if name not in fields:
            out.append((name, "missing", None))
        elif _type_name(fields[name]) != declared:
            out.append((name, "type", None))
    return out


def null_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per not-null contract column holding NULLs, with the count."""
    present = [c for c in contract.not_null if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_rows")) for c in present])
    return (
        counts.select(F.explode(rows).alias("r"))
        .select("r.column_name", F.lit("null").alias("problem"), F.col("r.n_rows").cast(LongType()).alias("n_rows"))
        .where(F.col("n_rows") > 0)
    )


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Columns in contract order (call after the contract holds)."""
    return df.select(*[name for name, _ in contract.columns])


# --- freshness ---------------------------------------------------------------


def load_volume(df: DataFrame, loaded_at: Column | str, source_name: str) -> DataFrame:
    """Rows delivered per calendar day of load time: ``source_name,
    load_date, rows``; rows without a load time are counted under NULL."""
    col = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    return df.groupBy(F.to_date(col).alias("load_date")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(source_name).alias("source_name"), "load_date", "rows"
    )


def stale_moments(
    sources: dict[str, tuple[DataFrame, str, dt.timedelta]], first: dt.datetime, last: dt.datetime, every: dt.timedelta
) -> DataFrame:
    """The moments from ``first`` to ``last`` at which a source was stale: ``as_of,
    source_name, max_loaded_at, stale_since, stale_seconds``.

    ``sources`` gives each name's rows, load-time column and limit.  At a moment only
    what was loaded by then counts; a source is stale when its latest load is older
    than the limit, or when it has none (then the last three columns are NULL).  Each
    table is scanned once: its latest load in every interval goes to the moment that
    ends the interval, and a running maximum carries it on.
    """
    spark = next(iter(sources.values()))[0].sparkSession
    micro = dt.timedelta(microseconds=1)
    step = every // micro
    start = F.lit(first).cast(TimestampNTZType())
    loads, names = [], []
    for name, (df, loaded_at, limit) in sources.items():
        load = F.col(loaded_at).cast(TimestampNTZType())
        late = F.timestamp_diff("MICROSECOND", start, load)
        interval = F.when(late <= 0, 0).otherwise(F.call_function("div", late - 1, F.lit(step)) + 1).cast("bigint")
        loads.append(df.groupBy(interval.alias("interval")).agg(F.max(load).alias("loaded")).select(F.lit(name).alias("source_name"), "interval", "loaded"))
        names.append(F.struct(F.lit(name).alias("source_name"), F.lit(limit // micro).cast("bigint").alias("limit")))
    found = loads[0]
    for more in loads[1:]:
        found = found.union(more)
    schedule = spark.range((last - first) // every + 1).select(F.col("id").alias("interval"), F.explode(F.array(*names)).alias("source"))
    schedule = schedule.select("interval", "source.*")
    # As many rows for each source as the schedule has moments.
    so_far = Window.partitionBy("source_name").orderBy("interval").rowsBetween(Window.unboundedPreceding, 0)
    known = schedule.join(found, ["source_name", "interval"], "left").select(
        F.timestamp_add("MICROSECOND", F.col("interval") * step, start).alias("as_of"),
        "source_name",
        F.max("loaded").over(so_far).alias("max_loaded_at"),
        "limit",
    )
    since = F.timestamp_add("MICROSECOND", F.col("limit"), F.col("max_loaded_at"))
    overdue = F.timestamp_diff("MICROSECOND", F.col("stale_since"), F.col("as_of"))
    return known.withColumn("stale_since", since).where(F.col("max_loaded_at").isNull() | (overdue > 0)).select(
        "as_of", "source_name", "max_loaded_at", "stale_since", (overdue / F.lit(1_000_000.0)).alias("stale_seconds")
    )


def freshness(
    df: DataFrame,
    loaded_at: Column | str,
    warn_after: dt.timedelta,
    as_of: str | dt.datetime | None,
    source_name: str,
) -> DataFrame:
    """One row: latest load time, its age at ``as_of`` in seconds (exact to
    the microsecond) and ``pass`` or ``warn``.

    It warns when the age is strictly above ``warn_after`` or when nothing was
    loaded.  ``as_of`` None means the current local time.
    """
    col = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    when = F.localtimestamp() if as_of is None else F.lit(as_of).cast(TimestampNTZType())
    limit_us = int(warn_after / dt.timedelta(microseconds=1))
    latest = df.agg(F.max(col.cast(TimestampNTZType())).alias("max_loaded_at"))
    age_us = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), F.col("as_of"))
    return latest.select(
        F.lit(source_name).alias("source_name"),
        "max_loaded_at",
        when.alias("as_of"),
    ).select(
        "source_name",
        "max_loaded_at",
        "as_of",
        (age_us.cast("double") / F.lit(1_000_000.0)).alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull() | (age_us > F.lit(limit_us)), F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


# --- DuckDB statements stating what the check queries return ---------------

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _not_null_sql(model_sql: str, columns) -> str:
    return "\nunion all\n".join(
        f"select '{c}' as column_name, * from ({model_sql}) m where {c} is null" for c in columns
    )


def _unique_sql(model_sql: str, column: str) -> str:
    return (
        f"select {column} as unique_field, count(*) as n_records from ({model_sql}) m "
        f"where {column} is not null group by 1 having count(*) > 1"
    )


def _accepted_sql(model_sql: str, column: str, values) -> str:
    return (
        f"select {column} as value_field, count(*) as n_records from ({model_sql}) m "
        f"where {column} is not null and {column} not in ({_sql_list(values)}) group by 1"
    )


def _positive_amount_sql(model_sql: str) -> str:
    return (
        f"select order_id, sum(amount) as total_amount from ({model_sql}) m "
        "where order_id is not null group by 1 having sum(amount) < 0"
    )


def _suite_sql(models: dict[str, str], checks) -> str:
    parts = []
    for ch in checks:
        src = f"({models[ch.table]}) m"
        if ch.kind == "not_null":
            n = f"(select count(*) from {src} where {ch.column} is null)"
        elif ch.kind == "unique":
            n = f"(select count(*) from ({_unique_sql(models[ch.table], ch.column)}) v)"
        elif ch.kind == "accepted_values":
            n = f"(select count(*) from ({_accepted_sql(models[ch.table], ch.column, ch.values)}) v)"
        else:
            n = f"(select count(*) from ({_positive_amount_sql(models[ch.table])}) v)"
        parts.append(
            f"select '{ch.table}' as table_name, '{ch.column}' as column_name, '{ch.kind}' as check_name, "
            f"{n} as failures, case when {n} = 0 then 'pass' else 'fail' end as status"
        )
    return "\nunion all\n".join(parts)


def _check_models() -> dict[str, str]:
    from martforge.operators import marts, staging

    return {
        "customers": "select id, first_name, last_name from shop_customers",
        "orders": "select id, user_id, order_date, state, _etl_loaded_at from shop_orders",
        "stg_customers": staging.STG_CUSTOMERS_SQL,
        "stg_orders": staging.STG_ORDERS_SQL,
        "stg_payments": staging.STG_PAYMENTS_SQL,
        "dim_customers": marts.DIM_CUSTOMERS_SQL,
        "order_analytics": marts.ORDER_ANALYTICS_SQL,
    }


_M = _check_models()

NOT_NULL_STG_PAYMENTS_SQL = _not_null_sql(
    _M["stg_payments"],
    ("payment_id", "order_id", "payment_method", "state", "created_at", "amount", "discount_percent"),
)
NOT_NULL_STG_ORDERS_SQL = _not_null_sql(_M["stg_orders"], ("order_id", "customer_id", "order_date", "state"))
NOT_NULL_STG_CUSTOMERS_SQL = _not_null_sql(_M["stg_customers"], ("customer_id", "first_name", "last_name", "surr_col"))
NOT_NULL_DIM_CUSTOMERS_SQL = _not_null_sql(
    _M["dim_customers"], ("customer_id", "first_name", "last_name", "number_of_orders")
)
UNIQUE_SURR_COL_SQL = _unique_sql(_M["stg_customers"], "surr_col")
UNIQUE_ORDER_IDS_SQL = _unique_sql(_M["stg_orders"], "order_id")
UNIQUE_PAYMENT_IDS_SQL = _unique_sql(_M["stg_payments"], "payment_id")
UNIQUE_REVENUE_EVENTS_SQL = _unique_sql("select * from revenue", "event_id")
ACCEPTED_ORDER_STATES_SQL = _accepted_sql(_M["order_analytics"], "state", ACCEPTED_ORDER_STATES)
ACCEPTED_PAYMENT_METHODS_SQL = _accepted_sql(_M["order_analytics"], "payment_method", ACCEPTED_PAYMENT_METHODS)
POSITIVE_AMOUNT_SQL = _positive_amount_sql(_M["order_analytics"])
SOURCE_KEY_CHECKS_SQL = _suite_sql(_M, [c for c in DECLARED_CHECKS if c.table in ("customers", "orders")])
CHECK_SUITE_SQL = _suite_sql(_M, DECLARED_CHECKS)

SOURCE_FRESHNESS_SQL = "\nunion all\n".join(
    f"""select '{name}' as source_name, max({col}) as max_loaded_at,
       timestamp '2026-03-01 00:00:00' as as_of,
       (epoch_us(timestamp '2026-03-01 00:00:00') - epoch_us(max({col}))) / 1e6 as age_seconds,
       case when max({col}) is null
              or epoch_us(timestamp '2026-03-01 00:00:00') - epoch_us(max({col})) > {limit_us}
            then 'warn' else 'pass' end as status
from {table}"""
    for name, table, col, limit_us in (
        ("orders", "shop_orders", "_etl_loaded_at", 10000 * 86400 * 10**6),
        ("payment", "payments", "_batched_at", 10000 * 86400 * 10**6),
        ("revenue", "revenue", "load_timestamp", 6 * 3600 * 10**6),
        ("trigger_new_orders", "trigger_new_orders", "order_date", 6 * 3600 * 10**6),
    )
)

SOURCE_LOAD_VOLUME_SQL = "\nunion all\n".join(
    f"select '{name}' as source_name, cast({col} as date) as load_date, count(*) as rows from {table} group by 2"
    for name, table, col in (
        ("orders", "shop_orders", "_etl_loaded_at"),
        ("payment", "payments", "_batched_at"),
        ("revenue", "revenue", "load_timestamp"),
        ("trigger_new_orders", "trigger_new_orders", "order_date"),
    )
)

# For every hour of 2024 and the two months after it.
STALE_SOURCES_ALERT_SQL = """
with loads as (
  select 'orders' as source_name, _etl_loaded_at as t, interval 10000 day as lim from shop_orders
  union all select 'payment', _batched_at, interval 10000 day from payments
  union all select 'revenue', load_timestamp, interval 6 hour from revenue
  union all select 'trigger_new_orders', order_date, interval 6 hour from trigger_new_orders),
limits(source_name, lim) as (values ('orders', interval 10000 day), ('payment', interval 10000 day),
                                    ('revenue', interval 6 hour), ('trigger_new_orders', interval 6 hour)),
moments as (select m as as_of, source_name, lim
            from range(timestamp '2024-01-01', timestamp '2025-03-01', interval 1 hour) r(m), limits),
known as (select m.as_of, m.source_name, l.t as max_loaded_at, l.t + m.lim as stale_since
          from moments m asof left join loads l on m.source_name = l.source_name and m.as_of >= l.t)
select as_of, source_name, max_loaded_at, stale_since, epoch_us(as_of - stale_since) / 1e6 as stale_seconds
from known where max_loaded_at is null or as_of > stale_since
"""

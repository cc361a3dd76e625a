"""Current state and history of re-delivered rows.

Sources deliver the same key again, unchanged or as a newer version with a
later load time.  ``latest_versions`` keeps one row per key, the one loaded
last; ``version_history`` keeps every version with the span it was current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, loaded_at: str, tie_breaks: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key``: the row with the greatest ``loaded_at``, ties
    going to the greatest ``tie_breaks`` values in order.

    Where rows equal in key and load time are identical, ties are harmless.
    ``row_number() = 1`` lets Spark apply a per-partition group limit before
    the shuffle, so a key with many versions is cut down map-side.
    """
    order = [F.col(loaded_at).desc()] + [F.col(c).desc() for c in tie_breaks]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def version_history(df: DataFrame, key: str, loaded_at: str) -> DataFrame:
    """Every distinct (key, load time) version with ``valid_from`` (its load
    time), ``valid_to`` (the next later load time of the key, NULL for the
    latest) and ``is_current``.  Exact repeats collapse."""
    versions = df.dropDuplicates([key, loaded_at])
    w = Window.partitionBy(key).orderBy(F.col(loaded_at))
    valid_to = F.lead(F.col(loaded_at)).over(w)
    cols = [c for c in df.columns if c != loaded_at]
    return versions.select(
        *cols,
        F.col(loaded_at).alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def latest_orders(orders: DataFrame) -> DataFrame:
    return latest_versions(orders, "id", "_etl_loaded_at")


def latest_payments(payments: DataFrame) -> DataFrame:
    return latest_versions(payments, "id", "_batched_at")


def latest_claims(claims: DataFrame) -> DataFrame:
    return latest_versions(claims, "claim_id", "loaded_at")


def merge_latest(current: DataFrame | None, incoming: DataFrame, key: str, loaded_at: str) -> DataFrame:
    """Upsert ``incoming`` into a current-state table: per key the version
    with the greatest load time wins, so an older version arriving late never
    replaces a newer one and re-applying the same rows changes nothing."""
    if current is None:
        return latest_versions(incoming, key, loaded_at)
    return latest_versions(current.unionByName(incoming), key, loaded_at)


LATEST_ORDERS_SQL = """
select id, user_id, order_date, state, _etl_loaded_at from (
  select *, row_number() over (partition by id order by _etl_loaded_at desc) as rn from shop_orders)
where rn = 1
"""

LATEST_PAYMENTS_SQL = """
select id, order_id, payment_method, state, amount, created, _batched_at from (
  select *, row_number() over (partition by id order by _batched_at desc) as rn from payments)
where rn = 1
"""

LATEST_CLAIMS_SQL = """
select claim_id, patient_id, provider_id, claim_amount, loaded_at from (
  select *, row_number() over (partition by claim_id order by loaded_at desc) as rn from claims)
where rn = 1
"""

ORDER_STATE_HISTORY_SQL = """
with v as (select distinct id, user_id, order_date, state, _etl_loaded_at from shop_orders)
select id, user_id, order_date, state, _etl_loaded_at as valid_from,
       lead(_etl_loaded_at) over (partition by id order by _etl_loaded_at) as valid_to,
       lead(_etl_loaded_at) over (partition by id order by _etl_loaded_at) is null as is_current
from v
"""

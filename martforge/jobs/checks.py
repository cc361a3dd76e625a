"""Jobs for data checks, the reporting contract and source freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.jobs.shop import ShopModels
from martforge.operators import quality
from martforge.sources import SOURCES, RawTables, Workspace, publish_table
from martforge.sources.contract import publish_checked

# Default reporting moment of the freshness report; pass ``as_of`` for a live
# check against the current time.
REPORT_AS_OF = "2026-03-01 00:00:00"


def not_null_stg_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payments failing any of the seven declared not-null checks."""
    cols = ("payment_id", "order_id", "payment_method", "state", "created_at", "amount", "discount_percent")
    return quality.not_null(ShopModels(spark, tables_dir).stg_payments, cols)


def not_null_stg_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders failing any of the four declared not-null checks."""
    return quality.not_null(
        ShopModels(spark, tables_dir).stg_orders, ("order_id", "customer_id", "order_date", "state")
    )


def not_null_stg_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers failing any of the four declared not-null checks."""
    return quality.not_null(
        ShopModels(spark, tables_dir).stg_customers, ("customer_id", "first_name", "last_name", "surr_col")
    )


def not_null_dim_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-dimension rows failing any of the four declared not-null checks."""
    return quality.not_null(
        ShopModels(spark, tables_dir).dim_customers,
        ("customer_id", "first_name", "last_name", "number_of_orders"),
    )


def unique_surr_col_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys shared by several staged customers (namesakes)."""
    return quality.unique(ShopModels(spark, tables_dir).stg_customers, "surr_col")


def unique_order_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order ids delivered more than once."""
    return quality.unique(ShopModels(spark, tables_dir).stg_orders, "order_id")


def unique_payment_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payment ids delivered more than once."""
    return quality.unique(ShopModels(spark, tables_dir).stg_payments, "payment_id")


def unique_revenue_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue event ids the feed delivered more than once."""
    return quality.unique(RawTables(spark, tables_dir).source("revenue"), "event_id")


def accepted_order_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order states outside the accepted list in the reporting table; the
    violations replace the stored-failures table on every run."""
    oa = ShopModels(spark, tables_dir).reported_orders
    bad = quality.accepted_values(oa, "state", quality.ACCEPTED_ORDER_STATES)
    ws = Workspace.create(spark, "accepted_states")
    return spark.table(publish_table(bad, ws, "accepted_values_order_analytics_state"))


def accepted_payment_methods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment methods outside the accepted list in the reporting table."""
    oa = ShopModels(spark, tables_dir).reported_orders
    return quality.accepted_values(oa, "payment_method", quality.ACCEPTED_PAYMENT_METHODS)


def positive_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose summed reporting amount is negative."""
    return quality.non_negative_total(ShopModels(spark, tables_dir).reported_orders)


def source_key_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared key checks on the raw customers and orders sources."""
    m = ShopModels(spark, tables_dir)
    checks = [c for c in quality.DECLARED_CHECKS if c.table in ("customers", "orders")]
    return quality.run_checks(spark, {"customers": m.customers, "orders": m.orders}, checks)


def check_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 31 declared checks, one verdict per check.

    The reporting table's checked columns are stored once in the run's schema
    so that its three checks read them instead of rebuilding the table; the
    order-state violations are stored as their own table, replaced on every
    run, and counted from it.
    """
    m = ShopModels(spark, tables_dir)
    ws = Workspace.create(spark, "check_suite")
    checked = ["order_id"] + [
        c.column for c in quality.DECLARED_CHECKS if c.table == "order_analytics" and c.column != "order_id"
    ]
    oa = spark.table(publish_table(m.reported_orders.select(*checked), ws, "order_analytics_checked"))
    stored = spark.table(
        publish_table(
            quality.accepted_values(oa, "state", quality.ACCEPTED_ORDER_STATES),
            ws,
            "accepted_values_order_analytics_state",
        )
    )
    tables = {
        "customers": m.customers,
        "orders": m.orders,
        "stg_customers": m.stg_customers,
        "stg_orders": m.stg_orders,
        "stg_payments": m.stg_payments,
        "dim_customers": m.dim_customers,
        "order_analytics": oa,
    }
    counts = {("order_analytics", "state", "accepted_values"): stored.agg(F.count(F.lit(1)).alias("n"))}
    return quality.run_checks(spark, tables, quality.DECLARED_CHECKS, counts)


def publish_order_analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the reporting table against its contract; store it only when the
    contract holds.  Returns the violations (empty when it was stored)."""
    ws = Workspace.create(spark, "order_analytics")
    return publish_checked(spark, ShopModels(spark, tables_dir).order_analytics, ws, "order_analytics")


def source_freshness_job(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Latest load time, age and pass/warn for each declared source with a
    freshness rule."""
    raw = RawTables(spark, tables_dir)
    parts = [
        quality.freshness(raw.source(name), spec.loaded_at, spec.warn_after, as_of, name)
        for name, spec in SOURCES.items()
        if spec.loaded_at
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_load_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered per load day for each declared source with a load time,
    to spot missing or doubled deliveries beside the freshness report."""
    raw = RawTables(spark, tables_dir)
    parts = [
        quality.load_volume(raw.source(name), spec.loaded_at, name) for name, spec in SOURCES.items() if spec.loaded_at
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_sources_alert_job(
    spark: SparkSession, tables_dir: str, first: str = "2024-01-01 00:00:00", last: str = "2025-02-28 23:00:00", every_hours: int = 1
) -> DataFrame:
    """Which declared sources were stale at each moment of a schedule, and for how long."""
    raw = RawTables(spark, tables_dir)
    sources = {name: (raw.source(name), spec.loaded_at, spec.warn_after) for name, spec in SOURCES.items() if spec.loaded_at}
    moments = dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(last)
    return quality.stale_moments(sources, *moments, dt.timedelta(hours=every_hours))

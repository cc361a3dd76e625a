"""Jobs for incremental refreshes of stored current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.plans import incremental
from martforge.session import ensure_checkpoint_dir
from martforge.sources import RawTables, Workspace
from martforge.sources.state import BucketedTable


def incremental_order_analytics_job(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    """Build the current-state reporting table in ``runs`` incremental runs
    over growing load-time cutoffs and return the stored table."""
    ensure_checkpoint_dir(spark)
    raw = RawTables(spark, tables_dir)
    customers, orders, payments = raw.source("customers"), raw.source("orders"), raw.source("payment")
    ws = Workspace.create(spark, "incremental_oa")
    both = orders.selectExpr("_etl_loaded_at as t").unionByName(payments.selectExpr("_batched_at as t"))
    for cutoff in incremental.default_cutoffs(both, "t", runs):
        incremental.refresh_order_analytics(spark, ws, customers, orders, payments, upto=cutoff)
    return BucketedTable(ws, incremental.CurrentStateRefresher.REPORT, ["order_id"]).read()


def incremental_dim_customers_job(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    """Build the stored customer dimension in ``runs`` incremental runs over
    growing load-time cutoffs and return the stored table."""
    ensure_checkpoint_dir(spark)
    raw = RawTables(spark, tables_dir)
    customers, orders = raw.source("customers"), raw.source("orders")
    ws = Workspace.create(spark, "incremental_dim")
    for cutoff in incremental.default_cutoffs(orders, "_etl_loaded_at", runs):
        incremental.refresh_dim_customers(spark, ws, customers, orders, upto=cutoff)
    return BucketedTable(ws, "dim_customers", ["customer_id"]).read()

"""Jobs for the shop models: sources, staging, marts and the reporting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import format_dollars
from martforge.operators import marts, staging, view_queries
from martforge.sources import RawTables, Workspace, publish_table, publish_view


class ShopModels:
    """The shop project's models over one folder of raw tables, built lazily.

    Every attribute is a DataFrame plan; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, tables_dir)

    @property
    def customers(self) -> DataFrame:
        return self.raw.source("customers")

    @property
    def orders(self) -> DataFrame:
        return self.raw.source("orders")

    @property
    def payment(self) -> DataFrame:
        return self.raw.source("payment")

    @property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.customers)

    @property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.orders)

    @property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.payment)

    @property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.stg_orders)

    @property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.stg_payments)

    @property
    def reported_orders(self) -> DataFrame:
        """The reporting table's order and payment columns.  Customer ids are
        unique, so leaving out the customer join changes no row."""
        return self.fct_orders.withColumn("amount", format_dollars("amount", multiplier=3))

    @property
    def order_analytics(self) -> DataFrame:
        return marts.order_analytics(self.fct_orders, self.dim_customers)


def _published_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    ws = Workspace.create(spark, name)
    return spark.table(publish_view(ws, name, query))


def dim_customers_query(raw: RawTables, orders_seen: str = "") -> str:
    """The customer dimension over the raw tables' files as SQL; ``orders_seen`` may
    add a condition on the order rows."""
    customers = view_queries.stg_customers(f"({raw.source_query('customers')})")
    orders = view_queries.stg_orders(f"({raw.source_query('orders')}) {orders_seen}")
    return view_queries.dim_customers(f"({customers})", f"({orders})")


def _stored_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    ws = Workspace.create(spark, name)
    return spark.table(publish_table(df, ws, name))


def stg_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers, published as a view."""
    query = view_queries.stg_customers(f"({RawTables(spark, tables_dir).source_query('customers')})")
    return _published_view(spark, query, "stg_customers")


def stg_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders, published as a view."""
    query = view_queries.stg_orders(f"({RawTables(spark, tables_dir).source_query('orders')})")
    return _published_view(spark, query, "stg_orders")


def stg_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payments, published as a view."""
    query = view_queries.stg_payments(f"({RawTables(spark, tables_dir).source_query('payment')})")
    return _published_view(spark, query, "stg_payments")


def dim_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension, published as a view."""
    return _published_view(spark, dim_customers_query(RawTables(spark, tables_dir)), "dim_customers")


def publish_dim_customers_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the customer dimension as a view of the catalog, which later sessions can
    read and which shows what has been added to the raw tables since."""
    return dim_customers_job(spark, tables_dir)


def fct_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact, stored as a fully replaced table and read back."""
    return _stored_table(spark, ShopModels(spark, tables_dir).fct_orders, "fct_orders")


def publish_fct_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the order fact, replacing any earlier table, and read it back."""
    return fct_orders_job(spark, tables_dir)


def order_analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide reporting table (the flagship query)."""
    return ShopModels(spark, tables_dir).order_analytics


def daily_orders_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: orders, returned orders, amount and return rate."""
    m = ShopModels(spark, tables_dir)
    return marts.daily_orders_returns(m.reported_orders, marts.time_spine(spark))


def descendent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue feed unchanged, published as a view."""
    return _published_view(spark, RawTables(spark, tables_dir).source_query("revenue"), "descendent")


def downstream_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load-stamped order batches unchanged, published as a view."""
    return _published_view(spark, RawTables(spark, tables_dir).source_query("trigger_new_orders"), "downstream_orders")


STAMP_SPLIT_DATE = "2022-01-01"


def stamp_new_orders_job(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Two incoming batches of order ids (ordered before and from the split
    date) unioned with duplicates kept and stamped with one load time, stored
    as a fully replaced table."""
    orders = RawTables(spark, tables_dir).source("orders")
    split = F.lit(STAMP_SPLIT_DATE).cast("date")
    early = orders.where(F.col("order_date") < split).select("id")
    late = orders.where(F.col("order_date") >= split).select("id")
    stamped = marts.stamp_load(early, late, column="order_date", at=at)
    return _stored_table(spark, stamped, "trigger_new_orders")


def source_scan_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers with their declared columns, checked first."""
    return RawTables(spark, tables_dir).source("customers")


def source_scan_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders with their declared columns, load time included."""
    return RawTables(spark, tables_dir).source("orders")


def source_scan_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payments with their declared columns, checked first."""
    return RawTables(spark, tables_dir).source("payment")


def source_scan_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue feed as stored, after checking its load-time column."""
    return RawTables(spark, tables_dir).source("revenue")


def source_scan_new_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load-stamped orders as stored, after checking their load time is a
    timestamp."""
    return RawTables(spark, tables_dir).source("trigger_new_orders")


# DuckDB statements over the raw tables stating what the source scans and the
# published feed copies return; the tests compare the jobs with them.
SOURCE_SCAN_CUSTOMERS_SQL = "select id, first_name, last_name from shop_customers"
SOURCE_SCAN_ORDERS_SQL = "select id, user_id, order_date, state, _etl_loaded_at from shop_orders"
SOURCE_SCAN_PAYMENTS_SQL = (
    "select id, order_id, payment_method, state, amount, created, _batched_at from payments"
)
SOURCE_SCAN_REVENUE_SQL = "select * from revenue"
SOURCE_SCAN_NEW_ORDERS_SQL = "select * from trigger_new_orders"
DESCENDENT_SQL = "select * from revenue"
DOWNSTREAM_ORDERS_SQL = "select * from trigger_new_orders"

"""Jobs for current-state tables, version history and the reports over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.jobs.shop import ShopModels
from martforge.operators import activity, baskets, campaigns, changes, current, marts, reporting, segments, settlements
from martforge.sources import RawTables, Workspace, publish_table
from martforge.sources.state import BucketedTable


def upsert_latest(
    spark: SparkSession, ws: Workspace, name: str, incoming: DataFrame, key: str, loaded_at: str
) -> DataFrame:
    """Upsert ``incoming`` into the bucketed current-state table ``name`` of
    ``ws`` (created when absent) and return the stored rows."""
    table = BucketedTable(ws, name, [key])
    table.upsert(incoming, lambda existing, rows: current.merge_latest(existing, rows, key, loaded_at))
    return table.read()


def latest_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state orders: the latest loaded version of every order id."""
    ws = Workspace.create(spark, "latest_orders")
    return upsert_latest(spark, ws, "latest_orders", RawTables(spark, tables_dir).source("orders"), "id", "_etl_loaded_at")


def latest_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state payments: the latest batched version of every payment id."""
    ws = Workspace.create(spark, "latest_payments")
    return upsert_latest(spark, ws, "latest_payments", RawTables(spark, tables_dir).source("payment"), "id", "_batched_at")


def latest_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state claims: the latest loaded version of every claim id."""
    ws = Workspace.create(spark, "latest_claims")
    return upsert_latest(spark, ws, "latest_claims", RawTables(spark, tables_dir)["claims"], "claim_id", "loaded_at")


def order_state_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded version of every order with its validity span, stored."""
    history = current.version_history(RawTables(spark, tables_dir).source("orders"), "id", "_etl_loaded_at")
    ws = Workspace.create(spark, "order_history")
    return spark.table(publish_table(history, ws, "order_state_history"))


class CurrentModels:
    """Current versions of the shop tables and the reports over them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.m = ShopModels(spark, tables_dir)

    @property
    def orders(self) -> DataFrame:
        return current.latest_orders(self.m.orders)

    @property
    def payments(self) -> DataFrame:
        return current.latest_payments(self.m.payment)

    @property
    def order_totals(self) -> DataFrame:
        return reporting.order_totals(self.orders, self.payments)

    @property
    def customer_lifetime_value(self) -> DataFrame:
        return reporting.customer_lifetime_value(self.m.customers, self.order_totals)


def order_analytics_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting table over current order and payment versions."""
    c = CurrentModels(spark, tables_dir)
    return reporting.order_analytics_current(c.m.customers, c.orders, c.payments)


def order_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current order: number of payments and dollars collected."""
    return CurrentModels(spark, tables_dir).order_totals


def customer_lifetime_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: current orders and dollars collected from them."""
    return CurrentModels(spark, tables_dir).customer_lifetime_value


def top_customers_by_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred customers with the highest lifetime value, ranked."""
    return reporting.top_customers_by_value(CurrentModels(spark, tables_dir).customer_lifetime_value)


def monthly_orders_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders per order month and state."""
    return reporting.monthly_orders_by_state(CurrentModels(spark, tables_dir).orders)


def payment_method_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment month and method: count, dollars and share."""
    return reporting.payment_method_mix(CurrentModels(spark, tables_dir).payments)


def customer_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of first-order-month cohorts."""
    return reporting.customer_cohorts(CurrentModels(spark, tables_dir).orders)


def customer_return_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: current orders, returned orders and their share."""
    return reporting.customer_return_rates(CurrentModels(spark, tables_dir).orders)


def orphan_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments lost by the order fact because their order is missing."""
    m = ShopModels(spark, tables_dir)
    return reporting.orphan_payments(m.payment, m.orders)


def orders_without_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders whose customer is missing or unknown."""
    m = ShopModels(spark, tables_dir)
    return reporting.orders_without_customer(m.stg_orders, m.customers)


def current_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current address with its cleaned comparison form."""
    return reporting.current_addresses(RawTables(spark, tables_dir)["customer_addresses"])


def rolling_customer_activity_job(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Per calendar day: orders, active customers and dollars of the last ``days`` days."""
    return activity.rolling_customer_activity(CurrentModels(spark, tables_dir).order_totals, marts.time_spine(spark), days)


def order_analytics_change_feed_job(spark: SparkSession, tables_dir: str, since: str = "2024-07-01 00:00:00") -> DataFrame:
    """What to insert, update and delete in a copy of the current reporting table that
    was taken at ``since``."""
    m = ShopModels(spark, tables_dir)
    moment = F.lit(dt.datetime.fromisoformat(since)).cast("timestamp_ntz")

    def report(orders: DataFrame, payments: DataFrame) -> DataFrame:
        return reporting.order_analytics_current(m.customers, current.latest_orders(orders), current.latest_payments(payments))

    before = report(m.orders.where(F.col("_etl_loaded_at") <= moment), m.payment.where(F.col("_batched_at") <= moment))
    return changes.row_changes(before, report(m.orders, m.payment), ["order_id", "payment_id"])


def settlement_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that the processor did not settle, or not as they should be."""
    return settlements.settlement_reconciliation(CurrentModels(spark, tables_dir).payments, RawTables(spark, tables_dir)["payment_settlements"])


def daily_settlement_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: dollars collected, dollars settled and the balance still owed."""
    settled = RawTables(spark, tables_dir)["payment_settlements"]
    return settlements.daily_settlement_balance(CurrentModels(spark, tables_dir).payments, settled, marts.time_spine(spark))


def campaign_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per channel, campaign and currency."""
    return campaigns.campaign_revenue(RawTables(spark, tables_dir).source("revenue"))


def customer_rfm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordering customer: scores for how recently, how often and for how much they ordered."""
    return segments.customer_rfm_scores(CurrentModels(spark, tables_dir).order_totals)


def products_bought_together_job(spark: SparkSession, tables_dir: str, min_buyers: int = 2) -> DataFrame:
    """Pairs of products that the same customers buy, to recommend one beside the other."""
    return baskets.products_bought_together(RawTables(spark, tables_dir).source("revenue"), min_buyers)

"""Jobs for the learned analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.jobs.current import CurrentModels
from martforge.operators import current, learned
from martforge.session import ensure_checkpoint_dir
from martforge.sources import RawTables


def return_risk_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current order's learned probability of being returned."""
    ensure_checkpoint_dir(spark)
    c = CurrentModels(spark, tables_dir)
    return learned.return_risk_scores(c.m.customers, c.orders, c.payments)


def order_volume_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of daily order counts for the 28 days after the history."""
    return learned.order_volume_forecast(spark, CurrentModels(spark, tables_dir).orders)


def claim_amount_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims scored for unusual amounts against their provider or
    specialty."""
    raw = RawTables(spark, tables_dir)
    return learned.claim_amount_anomalies(current.latest_claims(raw["claims"]), raw["providers"])

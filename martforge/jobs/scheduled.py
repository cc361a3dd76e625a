"""Jobs that work in a named schema and continue what earlier runs left there.

``schema`` names it; without a name a job starts a new one.  ``moments`` are the times
of the runs, in order; each run sees what had been loaded by its time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.jobs.current import CurrentModels
from martforge.plans import history, schedule, validated
from martforge.session import ensure_checkpoint_dir
from martforge.sources import RawTables, Workspace

SHOP_RUNS = ("2022-01-01", "2024-07-01", "2027-01-01", "2027-01-01")
REPORT_RUNS = ("2019-01-05", "2019-01-11", "2019-04-01", "2022-01-01", "2027-01-01")


def _workspace(spark: SparkSession, schema: str | None, prefix: str) -> Workspace:
    ensure_checkpoint_dir(spark)
    return Workspace.open(spark, schema) if schema else Workspace.create(spark, prefix)


def scheduled_shop_runs_job(
    spark: SparkSession, tables_dir: str, schema: str | None = None, moments: tuple[str, ...] = SHOP_RUNS
) -> DataFrame:
    """Run the shop's stored jobs at every moment, each run continuing the last, and
    report what each relation held after it."""
    ws = _workspace(spark, schema, "shop")
    first = schedule.next_run(ws, schedule.RUN_LOG)
    for moment in moments:
        schedule.run_shop(RawTables(spark, tables_dir), ws, dt.datetime.fromisoformat(moment))
    return spark.table(ws.table(schedule.RUN_LOG)).where(F.col("run") >= first)


def order_analytics_publish_history_job(
    spark: SparkSession, tables_dir: str, schema: str | None = None, moments: tuple[str, ...] = REPORT_RUNS
) -> DataFrame:
    """Publish the reporting table at every moment if its contract holds, and return
    the schema's history of such runs."""
    ws = _workspace(spark, schema, "reports")
    for moment in moments:
        history.publish_and_record(RawTables(spark, tables_dir), ws, dt.datetime.fromisoformat(moment))
    return spark.table(ws.table(history.HISTORY))


def publish_validated_orders_job(spark: SparkSession, tables_dir: str, schema: str | None = None) -> DataFrame:
    """Publish the reporting table from valid orders and payments; the others go to a
    quarantine table with all reasons."""
    models = CurrentModels(spark, tables_dir)
    ws = _workspace(spark, schema, "validated")
    return validated.publish_validated_orders(ws, models.m.customers, models.orders, models.payments)

"""Scheduled runs of the shop's stored jobs in one named schema.

Each run sees what had been loaded by its moment and goes on from the run before:
the fact is replaced, the current-state report takes in the newly loaded rows, the
revenue stream resumes where it ended, and the customer dimension is a view.  What
every relation then holds is noted in the schema's own list of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from martforge.jobs.shop import dim_customers_query
from martforge.operators import marts, staging
from martforge.plans.incremental import CurrentStateRefresher, LoadMarks, refresh_order_analytics
from martforge.sources import RawTables, Workspace, append_rows, publish_table, publish_view
from martforge.streaming import feeds

RUN_LOG = "shop_runs"
RUN_SCHEMA = "run int, as_of timestamp_ntz, relation string, row_count bigint"


def seen_by(df: DataFrame, loaded_at: str, moment: dt.datetime) -> DataFrame:
    """The rows that had been loaded by ``moment``."""
    return df.where(F.col(loaded_at) <= F.lit(moment).cast(TimestampNTZType()))


def next_run(ws: Workspace, log: str) -> int:
    """Number of the run that follows those in table ``log``, from 1."""
    if not ws.spark.catalog.tableExists(ws.table(log)):
        return 1
    return (ws.spark.table(ws.table(log)).agg(F.max("run")).first()[0] or 0) + 1


def stream_revenue_events(raw: RawTables, ws: Workspace, moment: dt.datetime) -> DataFrame:
    """Table ``revenue_events``: each event loaded by ``moment`` once.

    Rows loaded since the last run land as new files in a folder that the stream
    watches.  A run that stops in between lands them again, and the stream, which knows
    all events that it has passed on, drops the repeats."""
    landing = ws.path("landing", "revenue")
    marks = LoadMarks(ws, "revenue_load_marks")
    seen = marks.get().get("revenue")
    new = seen_by(raw.source("revenue"), "load_timestamp", moment)
    new = new if seen is None else new.where(F.col("load_timestamp") > F.lit(seen).cast(TimestampNTZType()))
    new.write.mode("append").parquet(landing)
    latest = new.agg(F.max("load_timestamp")).first()[0]
    events = feeds.read_stream(ws.spark, landing + "/", new.schema, feeds.DEFAULT_FILES_PER_BATCH).dropDuplicates(["event_id"])
    table = feeds.append_stream(events, ws, "revenue_events")
    if latest is not None:
        marks.put({"revenue": latest})
    return table


def run_shop(raw: RawTables, ws: Workspace, moment: dt.datetime) -> DataFrame:
    """One run over the rows loaded by ``moment``; returns ``run, as_of, relation,
    row_count`` for the four relations, which the run's log keeps as well.

    A run with the moment of the last one finds nothing new and changes no relation."""
    spark = ws.spark
    customers, orders, payments = raw.source("customers"), raw.source("orders"), raw.source("payment")
    fact = marts.fct_orders(
        staging.stg_orders(seen_by(orders, "_etl_loaded_at", moment)), staging.stg_payments(seen_by(payments, "_batched_at", moment))
    )
    publish_table(fact, ws, "fct_orders")
    refresh_order_analytics(spark, ws, customers, orders, payments, upto=moment)
    publish_view(ws, "dim_customers", dim_customers_query(raw, f"where _etl_loaded_at <= timestamp_ntz'{moment.isoformat(' ')}'"))
    stream_revenue_events(raw, ws, moment)
    run = next_run(ws, RUN_LOG)
    relations = ("fct_orders", CurrentStateRefresher.REPORT, "dim_customers", "revenue_events")
    counts = [(run, moment, name, feeds.read_table(spark, ws.table(name)).count()) for name in relations]
    held = spark.createDataFrame(counts, RUN_SCHEMA)
    append_rows(held, ws, RUN_LOG)
    return held

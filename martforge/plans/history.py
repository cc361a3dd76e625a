"""Publishing the reporting table run after run, with a lasting record of each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators import marts, staging
from martforge.operators.quality import ORDER_ANALYTICS_CONTRACT, any_null, conform, schema_violations
from martforge.plans.schedule import next_run, seen_by
from martforge.session import stored
from martforge.sources import RawTables, Workspace, append_rows, publish_table

HISTORY = "order_analytics_publish_history"
HISTORY_SCHEMA = "run int, as_of timestamp_ntz, verdict string, built_rows bigint, violating_rows bigint, published_rows bigint"


def publish_and_record(raw: RawTables, ws: Workspace, moment: dt.datetime) -> DataFrame:
    """Build the reporting table from what had been loaded by ``moment``, replace the
    published one only if its contract holds, and add a row to the history either way.
    Returns that row."""
    spark, contract = ws.spark, ORDER_ANALYTICS_CONTRACT
    orders = staging.stg_orders(seen_by(raw.source("orders"), "_etl_loaded_at", moment))
    payments = staging.stg_payments(seen_by(raw.source("payment"), "_batched_at", moment))
    built = marts.order_analytics(marts.fct_orders(orders, payments), marts.dim_customers(staging.stg_customers(raw.source("customers")), orders))
    broken = schema_violations(built, contract)
    # Built once: the rows counted are the rows published.
    built = stored(built)
    rows, violating = built.agg(F.count(F.lit(1)), F.count_if(any_null([c for c in contract.not_null if c in built.columns]))).first()
    passed = not broken and not violating
    if passed:
        publish_table(conform(built, contract), ws, "order_analytics")
    published = None
    if spark.catalog.tableExists(ws.table("order_analytics")):
        published = rows if passed else spark.table(ws.table("order_analytics")).count()
    entry = (next_run(ws, HISTORY), moment, "pass" if passed else "fail", rows, violating, published)
    record = spark.createDataFrame([entry], HISTORY_SCHEMA)
    append_rows(record, ws, HISTORY)
    return record

"""One full run of the shop project: build every model from the raw tables
and publish each as a view or a table in the run's own schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martforge.operators import marts, view_queries
from martforge.sources import RawTables, Workspace, publish_table, publish_view
from martforge.sources.contract import publish_checked

# The load-stamped orders model stamps these two literal order ids.
STAMPED_ORDER_IDS = (1, 2)


def run_project(
    spark: SparkSession,
    raw: RawTables,
    ws: Workspace,
    stamp_at: dt.datetime | None = None,
) -> DataFrame:
    """Build and publish the ten models; return ``relation, materialization,
    row_count`` per published relation.

    Staging models, the customer dimension and the two feed copies are views;
    the fact, the reporting table, the calendar and the stamped orders are
    tables, each fully replaced.  The reporting table is written only when
    its contract holds; otherwise it is reported as ``failed`` and any older
    table is left as it was.  Row counts are computed when the result is read.
    """
    sources = {name: f"({raw.source_query(name)})" for name in ("customers", "orders", "payment")}
    views = {
        "stg_customers": view_queries.stg_customers(sources["customers"]),
        "stg_orders": view_queries.stg_orders(sources["orders"]),
        "stg_payments": view_queries.stg_payments(sources["payment"]),
        "dim_customers": view_queries.dim_customers(ws.table("stg_customers"), ws.table("stg_orders")),
        "descendent": raw.source_query("revenue"),
        "downstream_orders": raw.source_query("trigger_new_orders"),
    }
    published: list[tuple[str, str, str | None]] = [(name, "view", publish_view(ws, name, query)) for name, query in views.items()]
    stg_o, stg_p = spark.table(ws.table("stg_orders")), spark.table(ws.table("stg_payments"))
    fct_name = publish_table(marts.fct_orders(stg_o, stg_p), ws, "fct_orders")
    published.append(("fct_orders", "table", fct_name))
    oa = marts.order_analytics(spark.table(fct_name), spark.table(ws.table("dim_customers")))
    violations = publish_checked(spark, oa, ws, "order_analytics")
    if violations.isEmpty():
        published.append(("order_analytics", "table", ws.table("order_analytics")))
    else:
        published.append(("order_analytics", "failed", None))
    published.append(("time_spine", "table", publish_table(marts.time_spine(spark), ws, "time_spine")))
    stamped = marts.stamp_load(
        spark.createDataFrame([(i,) for i in STAMPED_ORDER_IDS], "id bigint"), column="order_date", at=stamp_at
    )
    published.append(("trigger_new_orders", "table", publish_table(stamped, ws, "trigger_new_orders")))
    parts = []
    for relation, kind, name in published:
        if name is None:
            parts.append(
                spark.range(1).select(
                    F.lit(relation).alias("relation"),
                    F.lit(kind).alias("materialization"),
                    F.lit(None).cast(LongType()).alias("row_count"),
                )
            )
        else:
            parts.append(
                spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(relation).alias("relation"), F.lit(kind).alias("materialization"), "row_count"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_all_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full project run in a fresh schema, reported per relation."""
    return run_project(spark, RawTables(spark, tables_dir), Workspace.create(spark, "project"))


__all__ = ["run_project", "run_all_models_job"]

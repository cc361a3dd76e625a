"""A hot order holding a third of all payments: the order fact's plan lets
adaptive execution split it, where a plain left join could not."""

import pytest
from pyspark.sql import functions as F

from martforge.operators import marts, reporting, staging

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_order_is_split(spark, skew_conf):
    orders = spark.range(1, 20001).select(
        "id", (F.col("id") % 500).alias("user_id"), F.lit("2024-01-01").cast("date").alias("order_date"),
        F.lit("placed").alias("state"),
    )
    payments = spark.range(300_000).select(
        "id",
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 20000 + 1).cast("bigint").alias("order_id"),
        F.lit("coupon").alias("payment_method"), F.lit("completed").alias("state"),
        F.lit(100).cast("bigint").alias("amount"), F.lit(None).cast("date").alias("created"),
    )
    fct = marts.fct_orders(staging.stg_orders(orders), staging.stg_payments(payments))
    rows = fct.collect()
    assert len(rows) == 300_000
    plan = fct._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin(skew=true)" in plan
    hot = sum(1 for i in range(300_000) if i % 3 == 0 or i % 20000 == 0)
    assert sum(1 for r in rows if r.order_id == 1) == hot


def joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {name for name in ("SortMergeJoin", "ShuffledHashJoin", "BroadcastHashJoin") if name in plan}


def test_orphan_payments_do_not_sort_a_hot_order(spark, skew_conf):
    payments = spark.range(10).select("id", F.when(F.col("id") > 1, F.lit(1)).otherwise(F.lit(9)).alias("order_id"))
    found = reporting.orphan_payments(payments, spark.range(3))
    assert joins(found) == {"ShuffledHashJoin"}
    assert sorted(r.id for r in found.collect()) == [0, 1]


def test_reporting_table_does_not_sort_hot_orders_or_customers(spark, skew_conf):
    fct = spark.range(1).selectExpr(*[f"id as {c}" for c in marts.FCT_ORDERS_COLUMNS])
    dim = spark.range(1).selectExpr(*[f"id as {c}" for c in ("customer_id", "first_name", "last_name", "first_order_date", "most_recent_order_date")])
    assert joins(marts.order_analytics(fct, dim)) == {"ShuffledHashJoin"}
    orders = spark.range(3).selectExpr("id as order_id", "id as customer_id", "id as order_date", "id as state")
    payments = spark.range(3).selectExpr("id as order_id", *[f"id as {c}" for c in marts.PAYMENT_COLUMNS])
    assert joins(marts.fct_orders(orders, payments)) == {"ShuffledHashJoin"}

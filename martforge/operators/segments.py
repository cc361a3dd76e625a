"""Customers scored by how recently, how often and for how much they ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import materialize

SCORES = 5


def _cuts(customers: DataFrame, measure: str) -> list:
    """The values above which the next score begins, lowest first; none for an empty table.

    Equal values are counted together and the distinct ones dealt out by ranges, so each
    task sums its own and only the totals of the tasks are added up in one place."""
    counts = customers.groupBy(measure).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(measure)
    counts = materialize(counts.withColumn("part", F.spark_partition_id()))
    parts = counts.groupBy("part").agg(F.sum("n").alias("size"))
    # One row a task.
    before = parts.select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy()).alias("all")
    )
    so_far = F.sum("n").over(Window.partitionBy("part").orderBy(measure))
    ranked = counts.withColumn("so_far", so_far).join(before, "part").withColumn("so_far", F.col("so_far") + F.col("before"))
    reached = [F.min(F.when(F.col("so_far") * SCORES >= F.col("all") * k, F.col(measure))) for k in range(1, SCORES)]
    return [cut for cut in ranked.agg(*reached).first() if cut is not None]


def customer_rfm_scores(order_totals: DataFrame) -> DataFrame:
    """Each customer of ``order_totals`` with the date of their last order, their number
    of orders and dollars collected, and a score from 1 to 5 for each of the three.

    A score tells in which fifth of the customers lies the share that has a smaller
    value: 5 is latest, most or highest.  Customers with equal values have equal scores.
    Orders without a date or customer are left out.
    """
    dated = order_totals.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    customers = materialize(
        dated.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("collected_amount").cast("decimal(38,6)").alias("collected_amount"),
        )
    )

    def score(measure: str) -> Column:
        passed = [(F.col(measure) > F.lit(cut)).cast("int") for cut in _cuts(customers, measure)]
        return sum(passed, F.lit(1))

    return customers.select(
        "*",
        score("last_order_date").alias("recency_score"),
        score("orders").alias("frequency_score"),
        score("collected_amount").alias("monetary_score"),
    )


# DuckDB statement over the raw tables stating what the scores are, by ranking all customers.
CUSTOMER_RFM_SCORES_SQL = """
with o as (select * from (select *, row_number() over (partition by id order by _etl_loaded_at desc) rn from shop_orders) where rn = 1),
p as (select * from (select *, row_number() over (partition by id order by _batched_at desc) rn from payments) where rn = 1),
paid as (select order_id, sum(amount) as cents from p where state = 'completed' group by 1),
c as (select o.user_id as customer_id, max(o.order_date) as last_order_date, count(*) as orders,
             cast(coalesce(sum(paid.cents), 0) * 0.01 as decimal(38,6)) as collected_amount
      from o left join paid on o.id = paid.order_id where o.user_id is not null and o.order_date is not null group by 1)
select *, cast(1 + 5 * (rank() over (order by last_order_date) - 1) // count(*) over () as integer) as recency_score,
       cast(1 + 5 * (rank() over (order by orders) - 1) // count(*) over () as integer) as frequency_score,
       cast(1 + 5 * (rank() over (order by collected_amount) - 1) // count(*) over () as integer) as monetary_score
from c
"""

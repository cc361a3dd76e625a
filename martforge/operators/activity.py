"""Activity over sliding windows of calendar days.

An order counts on its own day and the days after it while the window still holds
it.  So every order adds to the running totals on its day and takes the same away
once the window has passed, and one sum along the calendar gives each day's value.
No order is copied to the days on which it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_customer_activity(order_totals: DataFrame, spine: DataFrame, days: int = 28) -> DataFrame:
    """For every day of ``spine``: ``orders``, ``active_customers`` and
    ``collected_amount`` of the ``days`` days that end with it.

    A customer is active once, however many orders the window has: the spans that
    follow a customer's order days are merged where they touch, and only their ends
    are counted.  Orders without a date are left out, those without a customer count
    as orders alone.
    """
    dated = order_totals.where(F.col("order_date").isNotNull())
    daily = dated.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), F.sum("collected_amount").alias("amount"))
    visits = dated.where(F.col("customer_id").isNotNull()).select("customer_id", "order_date").distinct()
    of_customer = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = visits.select(
        "order_date",
        F.coalesce(F.datediff("order_date", F.lag("order_date").over(of_customer)) >= days, F.lit(True)).alias("starts"),
        F.coalesce(F.datediff(F.lead("order_date").over(of_customer), "order_date") >= days, F.lit(True)).alias("ends"),
    )
    visitors = gaps.groupBy("order_date").agg(F.count_if("starts").alias("starting"), F.count_if("ends").alias("ending"))

    def changes(table: DataFrame, after: int, **amounts: Column) -> DataFrame:
        zero = {"orders": F.lit(0), "customers": F.lit(0), "amount": F.lit(0)} | amounts
        return table.select(
            F.date_add("order_date", after).alias("day"),
            zero["orders"].cast("bigint").alias("orders"),
            zero["customers"].cast("bigint").alias("customers"),
            zero["amount"].cast("decimal(38,6)").alias("amount"),
        )

    moves = (
        changes(daily, 0, orders=F.col("orders"), amount=F.col("amount"))
        .union(changes(daily, days, orders=-F.col("orders"), amount=-F.col("amount")))
        .union(changes(visitors, 0, customers=F.col("starting")))
        .union(changes(visitors, days, customers=-F.col("ending")))
    )
    # What happened before the calendar begins counts on its first day.
    first = F.lit(spine.agg(F.min("date_day")).first()[0])
    sums = [F.sum(c).alias(c) for c in ("orders", "customers", "amount")]
    per_day = moves.groupBy(F.greatest(F.col("day"), first).alias("date_day")).agg(*sums)
    # One row for each day of the calendar, whatever the number of orders.
    so_far = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)

    def running(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast(kind)

    return spine.join(per_day, "date_day", "left").select(
        "date_day",
        running("orders", "bigint").alias("orders"),
        running("customers", "bigint").alias("active_customers"),
        running("amount", "decimal(38,6)").alias("collected_amount"),
    )


# DuckDB statement over the raw tables stating what the report returns, by joining
# every day with the orders of its window.
ROLLING_CUSTOMER_ACTIVITY_SQL = """
with o as (select * from (select *, row_number() over (partition by id order by _etl_loaded_at desc) rn from shop_orders) where rn = 1),
p as (select * from (select *, row_number() over (partition by id order by _batched_at desc) rn from payments) where rn = 1),
paid as (select order_id, sum(amount) as cents from p where state = 'completed' group by 1),
t as (select o.order_date, o.user_id, coalesce(paid.cents, 0) as cents from o left join paid on o.id = paid.order_id),
spine as (select cast(d as date) as date_day from range(date '2000-01-01', date '2027-01-01', interval 1 day) r(d))
select s.date_day, count(t.order_date) as orders, count(distinct t.user_id) as active_customers,
       cast(coalesce(sum(t.cents), 0) * 0.01 as decimal(38,6)) as collected_amount
from spine s left join t on t.order_date between s.date_day - 27 and s.date_day
group by 1
"""

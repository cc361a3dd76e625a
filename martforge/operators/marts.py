"""Shop marts: customer dimension, order fact, wide reporting table, calendar
and the daily dashboard feed.

Plans are written so that a hot key cannot pin one task: aggregates run before
joins (with map-side partial aggregation), the order fact is an inner join plus
an anti join so adaptive execution may split a hot order on either input, and
no side is broadcast unless its size is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType

from martforge.functions import format_dollars

PAYMENT_COLUMNS = ("payment_id", "payment_method", "amount", "created_at", "discount_percent")
FCT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "order_date", "state",
    "payment_id", "payment_method", "amount", "created_at", "discount_percent",
)
ORDER_ANALYTICS_COLUMNS = (
    "order_id", "customer_id", "first_name", "last_name", "order_date", "state",
    "payment_id", "payment_method", "amount", "created_at",
    "first_order_date", "most_recent_order_date",
)
RETURNED_STATES = ("returned", "return_pending")


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per ``customer_id`` of staged orders: first and latest order date and
    the number of rows with an order id."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("order_id").alias("number_of_orders"),
    )


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each staged customer with first and latest order date and order count.

    Orders of every state count and repeated rows each count; a customer
    without orders gets NULL dates and 0.  The orders are aggregated before
    the join, so both join inputs hold one row per customer.
    """
    stats = customer_order_stats(orders)
    return (
        customers.select("customer_id", "first_name", "last_name")
        .join(stats, "customer_id", "left")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "first_order_date",
            "most_recent_order_date",
            F.coalesce(F.col("number_of_orders"), F.lit(0).cast(LongType())).alias(
                "number_of_orders"
            ),
        )
    )


def fct_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every staged order with each of its staged payments, or once with NULL
    payment columns when it has none.

    Equivalent to ``orders LEFT JOIN payments USING (order_id)``, written as
    an inner join plus the unpaid orders (anti join on the distinct paid
    order ids) so that an order holding a large share of all payments can be
    split by adaptive execution; a left join could not split its right side.
    Orders and paid ids, with few rows for each key, are the hashed sides, so no task
    has to sort the payments of such an order.
    The order's ``state`` is kept; failed and pending payments are included.
    """
    pay = payments.select("order_id", *PAYMENT_COLUMNS)
    paid = orders.hint("shuffle_hash").join(pay, "order_id", "inner").select(*FCT_ORDERS_COLUMNS)
    paid_ids = pay.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    types = dict((f.name, f.dataType) for f in pay.schema.fields)
    unpaid = orders.join(paid_ids.hint("shuffle_hash"), "order_id", "left_anti").select(
        "order_id",
        "customer_id",
        "order_date",
        "state",
        *[F.lit(None).cast(types[c]).alias(c) for c in PAYMENT_COLUMNS],
    )
    return paid.unionByName(unpaid)


def order_analytics(fct: DataFrame, dim: DataFrame, multiplier: int = 3) -> DataFrame:
    """The wide reporting table: each fact row with its customer's names and
    order dates and the amount run through ``format_dollars``.

    ``customer_id`` comes from the order, so it survives when no customer
    matches; ``order_id`` repeats once per payment.  The dimension, one row per
    customer, is the hashed side: the fact passes by unsorted, so a customer with a
    large share of all rows takes no more memory than others.
    """
    d = dim.select("customer_id", "first_name", "last_name", "first_order_date", "most_recent_order_date").hint("shuffle_hash")
    return fct.join(d, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "first_name",
        "last_name",
        "order_date",
        "state",
        "payment_id",
        "payment_method",
        format_dollars("amount", multiplier=multiplier).alias("amount"),
        "created_at",
        "first_order_date",
        "most_recent_order_date",
    )


def time_spine(
    spark: SparkSession,
    start: str | dt.date = "2000-01-01",
    end: str | dt.date = "2027-01-01",
) -> DataFrame:
    """One ``date_day`` row per day from ``start`` up to, not including, ``end``."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = max((e - s).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(s).cast(DateType()), F.col("id").cast("int")).alias("date_day")
    )


def daily_orders_returns(oa: DataFrame, spine: DataFrame) -> DataFrame:
    """For every calendar day: distinct orders, distinct returned orders, the
    summed reporting amount and the return rate.

    Two aggregation levels replace distinct counts: first one row per (day,
    order), then per day.  Days without rows give zeros and a NULL rate;
    rows outside the calendar are ignored.
    """
    returned = F.col("state").isin(*RETURNED_STATES)
    per_order = (
        oa.where(F.col("order_date").isNotNull())
        .groupBy("order_date", "order_id")
        .agg(
            F.max(F.when(returned, 1).otherwise(0)).alias("is_returned"),
            F.sum("amount").alias("amount"),
        )
    )
    per_day = per_order.groupBy("order_date").agg(
        F.count("order_id").alias("orders"),
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("is_returned")).otherwise(0)).alias(
            "returned_orders"
        ),
        F.sum("amount").alias("amount"),
    )
    joined = spine.join(per_day, spine["date_day"] == per_day["order_date"], "left")
    orders = F.coalesce(F.col("orders"), F.lit(0).cast(LongType()))
    returned_orders = F.coalesce(F.col("returned_orders").cast(LongType()), F.lit(0).cast(LongType()))
    return joined.select(
        "date_day",
        orders.alias("orders"),
        returned_orders.alias("returned_orders"),
        F.coalesce(F.col("amount"), F.lit(0)).cast(DecimalType(38, 2)).alias("amount"),
        F.when(orders > 0, returned_orders.cast("double") / orders.cast("double")).alias("return_rate"),
    )


def stamp_load(*batches: DataFrame, column: str = "order_date", at=None) -> DataFrame:
    """Union batches, keeping duplicates, and stamp every row with one load
    time: ``at`` when given, else the query's current local timestamp."""
    if not batches:
        raise ValueError("stamp_load needs at least one batch")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    stamp = F.localtimestamp() if at is None else F.lit(at).cast("timestamp_ntz")
    return out.withColumn(column, stamp)


def passthrough(df: DataFrame) -> DataFrame:
    """Every row and column unchanged (a published copy of a feed)."""
    return df.select("*")


__all__ = [
    "customer_order_stats",
    "daily_orders_returns",
    "dim_customers",
    "fct_orders",
    "order_analytics",
    "passthrough",
    "stamp_load",
    "time_spine",
]

# DuckDB statements over the raw tables stating what the marts return; the
# tests compare the DataFrame plans with them.
DIM_CUSTOMERS_SQL = """
with o as (
  select user_id as customer_id, min(order_date) as first_order_date,
         max(order_date) as most_recent_order_date, count(id) as number_of_orders
  from shop_orders group by 1)
select c.id as customer_id, c.first_name, c.last_name, o.first_order_date,
       o.most_recent_order_date, coalesce(o.number_of_orders, 0) as number_of_orders
from shop_customers c left join o on c.id = o.customer_id
"""

FCT_ORDERS_SQL = """
select o.id as order_id, o.user_id as customer_id, o.order_date, o.state,
       p.id as payment_id, p.payment_method, cast(p.amount * 0.01 as decimal(38,6)) as amount,
       p.created as created_at,
       case when p.order_id is not null
            then cast(case when p.payment_method = 'coupon' then 0.05 else 0.00 end as decimal(10,2))
       end as discount_percent
from shop_orders o left join payments p on o.id = p.order_id
"""

ORDER_ANALYTICS_SQL = """
with dim as (""" + DIM_CUSTOMERS_SQL + """),
fct as (""" + FCT_ORDERS_SQL + """)
select f.order_id, f.customer_id, d.first_name, d.last_name, f.order_date, f.state,
       f.payment_id, f.payment_method, cast(f.amount * 3 as decimal(16,2)) as amount,
       f.created_at, d.first_order_date, d.most_recent_order_date
from fct f left join dim d on f.customer_id = d.customer_id
"""

DAILY_ORDERS_RETURNS_SQL = """
with oa as (""" + ORDER_ANALYTICS_SQL + """),
spine as (select cast(d as date) as date_day
          from range(date '2000-01-01', date '2027-01-01', interval 1 day) t(d)),
agg as (
  select order_date, count(distinct order_id) as orders,
         count(distinct case when state in ('returned', 'return_pending') then order_id end)
             as returned_orders,
         sum(amount) as amount
  from oa where order_date is not null group by 1)
select s.date_day, coalesce(a.orders, 0) as orders, coalesce(a.returned_orders, 0) as returned_orders,
       cast(coalesce(a.amount, 0) as decimal(38,2)) as amount,
       case when coalesce(a.orders, 0) > 0 then a.returned_orders / a.orders end as return_rate
from spine s left join agg a on s.date_day = a.order_date
"""

TIME_SPINE_SQL = """
select cast(d as date) as date_day
from range(date '2000-01-01', date '2027-01-01', interval 1 day) t(d)
"""
